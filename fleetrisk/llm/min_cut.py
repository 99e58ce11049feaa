"""Minimum cut of a small graph whose nodes prefer one of two sides."""

from __future__ import annotations

from collections import deque


def source_side(preference: list[int], links: dict[tuple[int, int], int]) -> list[bool]:
    """Which nodes a minimum cut leaves with the source.

    A positive preference is the cost of parting a node from the source, a
    negative one that of parting it from the sink; a link costs its capacity when
    its ends are parted. Flow is sent from one preferring node after the other
    along shortest paths. Once a node reaches no open sink, neither it nor what it
    reaches ever will, so these nodes stay with the source and are left out from
    then on. Of several minimum cuts, the one with the fewest such nodes results.
    """
    room: list[dict[int, int]] = [{} for _ in preference]
    for (a, b), capacity in links.items():
        room[a][b] = room[a].get(b, 0) + capacity
        room[b][a] = room[b].get(a, 0) + capacity
    excess = list(preference)
    settled = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not settled[start]:
            reached_from, queue, end = {start: start}, deque([start]), None
            while queue and end is None:
                node = queue.popleft()
                for other, capacity in room[node].items():
                    if capacity and other not in reached_from and not settled[other]:
                        reached_from[other] = node
                        if excess[other] < 0:
                            end = other
                            break
                        queue.append(other)
            if end is None:
                for node in reached_from:
                    settled[node] = True
                break
            path = [end]
            while path[-1] != start:
                path.append(reached_from[path[-1]])
            steps = list(zip(path[1:], path[:-1], strict=True))
            flow = min(excess[start], -excess[end], *(room[a][b] for a, b in steps))
            excess[start] -= flow
            excess[end] += flow
            for a, b in steps:
                room[a][b] -= flow
                room[b][a] += flow
    return settled
