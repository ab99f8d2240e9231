"""Region outlines as directed edges: cut them at a line, and chain them into polygons.

An outline is a list of edges (ax, ay, bx, by) that have the region on their left. Any
set of such edges that closes is a valid outline, in whatever order, so a region is cut or
merged edge by edge and turned back into polygons only once, at the end.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from math import hypot

Edge = tuple[float, float, float, float]
Ring = list[tuple[float, float]]


def twice_area(ring: Ring) -> float:
    """Twice the signed area of a closed ring, positive if counter-clockwise."""
    x0, y0 = ring[0]
    return sum((ax - x0) * (by - y0) - (bx - x0) * (ay - y0) for (ax, ay), (bx, by) in zip(ring, ring[1:]))


def contains(ring: Ring, x: float, y: float) -> bool:
    """Even-odd test of a point that isn't on the ring."""
    inside = False
    for (ax, ay), (bx, by) in zip(ring, ring[1:]):
        if (ay > y) != (by > y) and x < ax + (bx - ax) * (y - ay) / (by - ay):
            inside = not inside
    return inside


def outline(polygons: list[list[Ring]]) -> list[Edge]:
    """The directed edges of polygons whose rings may wind either way and may lack the closing vertex."""
    edges = []
    for polygon in polygons:
        for i, ring in enumerate(polygon):
            if len(ring) < 3:
                continue
            closed = ring if ring[0] == ring[-1] else [*ring, ring[0]]
            if (twice_area(closed) < 0) != (i > 0):
                closed = closed[::-1]
            edges += [(*a, *b) for a, b in zip(closed, closed[1:]) if a != b]
    return edges


def halves(edges: list[Edge], axis: int, at: float) -> tuple[list[Edge], list[Edge]]:
    """The parts of an outline below and above the line where coordinate ``axis`` is ``at``, each closed along the line."""
    low, high, rising, falling = [], [], [], []
    for edge in edges:
        a, b = edge[:2], edge[2:]
        if (a[axis] < at) == (b[axis] < at):
            (low if a[axis] < at else high).append(edge)
            continue
        # measured from the lower end whichever way the edge runs, so neighbours get the same vertex
        p, q = (a, b) if a[axis] < at else (b, a)
        other = p[1 - axis] + (q[1 - axis] - p[1 - axis]) * ((at - p[axis]) / (q[axis] - p[axis]))
        cut = (at, other) if axis == 0 else (other, at)
        first, second = (low, high) if a[axis] < at else (high, low)
        first.append((*a, *cut))
        second.append((*cut, *b))
        (rising if a[axis] < at else falling).append(cut)
    # along the line the region lies between an edge that crosses it one way and the next that crosses back
    for a, b in zip(sorted(rising), sorted(falling)):
        low.append((*a, *b))
        high.append((*b, *a))
    return without_doubles(low, axis, at), without_doubles(high, axis, at)


def without_doubles(edges: list[Edge], axis: int, at: float) -> list[Edge]:
    """The same outline where edges along the line that run against each other cancel."""
    turns: dict[float, int] = defaultdict(int)
    rest = []
    for edge in edges:
        if edge[axis] == at == edge[axis + 2]:
            turns[edge[1 - axis]] += 1
            turns[edge[3 - axis]] -= 1
        else:
            rest.append(edge)
    point = lambda other: (at, other) if axis == 0 else (other, at)
    stops, net = sorted(turns), 0
    for a, b in zip(stops, stops[1:]):
        net += turns[a]
        rest += [(*point(a), *point(b)) if net > 0 else (*point(b), *point(a))] * abs(net)
    return rest


def assemble(edges: Iterable[Edge]) -> list[list[Ring]]:
    """Polygons of closed rings, the shell counter-clockwise and first, its holes clockwise.

    A ring is cut off whenever the walk comes back to a vertex, so rings touch themselves nowhere.
    Each hole belongs to the smallest shell around it.
    """
    ahead = defaultdict(list)
    for ax, ay, bx, by in edges:
        ahead[ax, ay].append((bx, by))
    shells, holes = [], []
    for start in list(ahead):
        while ahead[start]:
            path, place = [start], {start: 0}
            while path and ahead[path[-1]]:
                vertex = ahead[path[-1]].pop()
                if vertex not in place:
                    place[vertex] = len(path)
                    path.append(vertex)
                    continue
                ring = [*path[place[vertex] :], vertex]
                for left in path[place[vertex] + 1 :]:
                    del place[left]
                del path[place[vertex] + 1 :]
                area = twice_area(ring)
                if area:
                    (shells if area > 0 else holes).append((abs(area), ring))
    shells.sort(key=lambda s: s[0])
    polygons = [[ring] for _, ring in shells]
    for _, ring in holes:
        (ax, ay), (bx, by) = ring[:2]
        # a point of the region right beside the hole, so that touching rings don't matter
        step = min(1e-3, hypot(bx - ax, by - ay) / 1e3) / hypot(bx - ax, by - ay)
        x, y = (ax + bx) / 2 - (by - ay) * step, (ay + by) / 2 + (bx - ax) * step
        around = next((p for p in polygons if contains(p[0], x, y)), None)
        if around is not None:
            around.append(ring)
    return polygons
