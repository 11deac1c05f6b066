"""Outlines of areas given by line segments: what lines enclose, and unions and differences of areas.

Points are complex numbers, x + iy. Segments run from ``a`` to ``b``; those that border an area have it on their left.
These functions work on one area at a time. They are the part of map import that no join expresses.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import numpy as np

#: A point so near to a segment, in map units, lies on it.
TOUCH = 1e-6
#: Segments compared with all others at a time.
ROWS = 256
#: Direction of the rays that count covering areas. No street grid follows it.
RAY = complex(np.cos(1.0), np.sin(1.0))


def cross(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Positive where b turns left of a."""
    return (a.conj() * b).imag


def _overlaps(low: np.ndarray, high: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs i, j for which low[i]..high[i] and lows[j]..highs[j] overlap, a few j at a time."""
    order = np.argsort(lows)
    for at in range(0, len(order), ROWS):
        some = order[at:at + ROWS]
        fit = np.flatnonzero((low <= highs[some].max()) & (high >= lows[some].min()))
        i, j = np.nonzero((low[fit, None] <= highs[some]) & (high[fit, None] >= lows[some]))
        yield fit[i], some[j]


def _cuts(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Segments that others touch or cross, and the points where they do."""
    left, right = np.minimum(a.real, b.real) - TOUCH, np.maximum(a.real, b.real) + TOUCH
    low, high = np.minimum(a.imag, b.imag) - TOUCH, np.maximum(a.imag, b.imag) + TOUCH
    found, points = [], []
    for i, j in _overlaps(low, high, low, high):
        near = (i != j) & (left[i] <= right[j]) & (right[i] >= left[j])
        i, j = i[near], j[near]
        along, length = b[i] - a[i], np.abs(b[i] - a[i])
        ends = []
        for end in (a[j], b[j]):
            side = cross(along, end - a[i]) / length
            at = ((end - a[i]) * along.conj()).real / length
            on = (np.abs(side) <= TOUCH) & (at > TOUCH) & (at < length - TOUCH)
            found.append(i[on])
            points.append(end[on])
            ends.append(np.where(np.abs(side) <= TOUCH, 0, side))
        other = b[j] - a[j]
        one, two = cross(other, a[i] - a[j]) / np.abs(other), cross(other, b[i] - a[j]) / np.abs(other)
        through = (i < j) & (ends[0] * ends[1] < 0) & (one * two < 0) & (np.abs(one) > TOUCH) & (np.abs(two) > TOUCH)
        i, j = i[through], j[through]
        point = a[i] + (b[i] - a[i]) * (one[through] / (one[through] - two[through]))
        found += [i, j]
        points += [point, point]
    return np.concatenate(found or [np.zeros(0, np.int64)]), np.concatenate(points or [np.zeros(0, complex)])


def joined(a: np.ndarray, b: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The segments cut where others touch or cross them. Equal ones become one with the sum of their weights.

    A segment of the opposite direction counts negatively, and a sum of 0 is left out.
    """
    real = a != b
    a, b, weight = a[real], b[real], weight[real]
    cut, point = _cuts(a, b)
    if len(cut):
        owner = np.concatenate([np.arange(len(a)), cut, np.arange(len(a))])
        stop = np.concatenate([a, point, b])
        order = np.lexsort((np.abs(stop - a[owner]), owner))
        owner, stop = owner[order], stop[order]
        next_to = owner[1:] == owner[:-1]
        a, b, weight = stop[:-1][next_to], stop[1:][next_to], weight[owner[1:][next_to]]
        real = a != b
        a, b, weight = a[real], b[real], weight[real]
    back = (a.real > b.real) | ((a.real == b.real) & (a.imag > b.imag))
    ends = np.stack([np.where(back, b, a), np.where(back, a, b)], 1)
    ends, same = np.unique(ends, axis=0, return_inverse=True)
    total = np.bincount(same.ravel(), np.where(back, -weight, weight), len(ends)).astype(np.int64)
    a, b, total = ends[total != 0, 0], ends[total != 0, 1], total[total != 0]
    return np.where(total > 0, a, b), np.where(total > 0, b, a), np.abs(total)


def loops(a: np.ndarray, b: np.ndarray) -> list[np.ndarray]:
    """Closed walks over all segments, as their numbers, each around one face on its left.

    At a junction the walk takes the first segment clockwise from where it came. Walks that end are left out.
    """
    leaving = defaultdict(list)
    for i, (start, turn) in enumerate(zip(a.tolist(), np.angle(b - a).tolist())):
        leaving[start].append((turn, i))
    for turns in leaving.values():
        turns.sort()
    after = []
    for end, turn in zip(b.tolist(), np.angle(a - b).tolist()):
        turns = leaving.get(end)
        after.append(turns[bisect_left(turns, (turn, -1)) - 1][1] if turns else -1)
    seen, found = np.zeros(len(a), bool), []
    for first in range(len(a)):
        walk, i = [], first
        while i >= 0 and not seen[i]:
            seen[i] = True
            walk.append(i)
            i = after[i]
        if walk and i == first:
            found.append(np.array(walk))
    return found


def signed_area(points: np.ndarray) -> float:
    """Of a ring, which need not be closed; positive if counter-clockwise."""
    points = points - points[0]
    return float(cross(points, np.roll(points, -1)).sum() / 2)


def enclosed(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The border of all that the lines enclose, which is everything but the face outside.

    Loose ends and lines within the enclosed area aren't part of it.
    """
    back = (a.real > b.real) | ((a.real == b.real) & (a.imag > b.imag))
    a, b, _ = joined(np.where(back, b, a), np.where(back, a, b), np.ones(len(a), np.int64))
    while len(a):  # without loose ends
        _, at = np.unique(np.concatenate([a, b]), return_inverse=True)
        whole = (np.bincount(at)[at] > 1).reshape(2, -1).all(0)
        if whole.all():
            break
        a, b = a[whole], b[whole]
    n = len(a)
    a, b = np.concatenate([a, b]), np.concatenate([b, a])
    outside = np.zeros(2 * n, bool)
    for walk in loops(a, b):
        outside[walk] = signed_area(a[walk]) <= 0
    border = outside & ~np.roll(outside, n)  # the other direction of segment i is i + n or i - n
    return b[border], a[border]


def _cover(a: np.ndarray, b: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many areas cover each segment's left and right side."""
    a, b = a / RAY, b / RAY
    middle, height = (a + b) / 2, (b - a).imag
    beyond = np.zeros(len(a))
    for i, j in _overlaps(np.minimum(a.imag, b.imag), np.maximum(a.imag, b.imag), middle.imag, middle.imag):
        through = (i != j) & ((a.imag[i] > middle.imag[j]) != (b.imag[i] > middle.imag[j]))
        i, j = i[through], j[through]
        # the ray runs towards larger x; the segment lies there if the middle is on the proper side of it
        to_right = (cross(b[i] - a[i], middle[j] - a[i]) > 0) == (height[i] > 0)
        i, j = i[to_right], j[to_right]
        beyond += np.bincount(j, np.sign(height[i]) * weight[i], len(a))
    own = np.sign(height) * weight
    return np.where(height > 0, beyond + own, beyond), np.where(height > 0, beyond, beyond + own)


def outline(a: np.ndarray, b: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
    """Rings around all that the bordered areas cover by a sum of weights above 0. They are closed, and holes clockwise."""
    a, b, weight = joined(a, b, weight)
    left, right = _cover(a, b, weight)
    border = (left > 0) != (right > 0)
    turned = right[border] > 0
    a, b = np.where(turned, b[border], a[border]), np.where(turned, a[border], b[border])
    rings = []
    for walk in loops(a, b):
        path, places = [], {}
        for point in a[walk].tolist():  # a ring that meets itself is cut there
            if point in places:
                at = places[point]
                rings.append(path[at:])
                for p in path[at:]:
                    del places[p]
                del path[at:]
            places[point] = len(path)
            path.append(point)
        rings.append(path)
    return [np.array(ring + ring[:1]) for ring in rings if len(ring) > 2]


def _within(point: complex, ring: np.ndarray) -> bool:
    a, b = ring[:-1] - point, ring[1:] - point
    through = (a.imag > 0) != (b.imag > 0)
    return bool((through & ((cross(a, b) > 0) == (b.imag > a.imag))).sum() % 2)


def parts_of(rings: list[np.ndarray]) -> list[list[np.ndarray]]:
    """An Area's parts: each counter-clockwise ring, followed by its holes."""
    sized = sorted(((signed_area(ring[:-1]), i) for i, ring in enumerate(rings)), key=lambda r: abs(r[0]))
    parts = {i: [rings[i]] for size, i in sized if size > 0}
    for size, i in sized:
        if size < 0:
            middle = (rings[i][0] + rings[i][1]) / 2
            owner = next((j for area, j in sized if area > -size and _within(middle, rings[j])), None)
            if owner is not None:
                parts[owner].append(rings[i])
    return list(parts.values())
