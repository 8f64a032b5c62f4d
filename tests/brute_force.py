"""Brute-force reference implementations of the library's distributed algorithms."""

import csv
import io
import math
import zipfile
from collections import defaultdict
from collections.abc import Hashable, Iterable


def distance_metres(a: tuple[float, float], b: tuple[float, float]) -> float:
    def to_unit_vector(lat: float, lon: float) -> tuple[float, ...]:
        lat, lon = math.radians(lat), math.radians(lon)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6_371_000
        * math.asin(min(1, math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2))
    )


def hop_distances(origin: Hashable, adjacency: dict) -> dict:
    hops, queue = {origin: 0}, [origin]
    for node in queue:
        for neighbour in adjacency[node] - hops.keys():
            hops[neighbour] = hops[node] + 1
            queue.append(neighbour)
    return hops


def build_adjacency(edges: Iterable[tuple]) -> dict:
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    return adjacency


def find_components(nodes: Iterable, edges: Iterable[tuple]) -> set[frozenset]:
    adjacency = build_adjacency(edges)
    components = set()
    unvisited = set(nodes)
    while unvisited:
        component = frozenset(hop_distances(unvisited.pop(), adjacency))
        components.add(component)
        unvisited -= component
    return components


def group_by_label(labelled_items: Iterable[tuple]) -> set[frozenset]:
    """Group (item, label) pairs into one set of items per label."""
    items_by_label = defaultdict(set)
    for item, label in labelled_items:
        items_by_label[label].add(item)
    return set(map(frozenset, items_by_label.values()))


def unzip(content: bytes) -> dict[str, bytes] | None:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            return {
                entry.filename: archive.read(entry)
                for entry in archive.infolist()
                if not entry.is_dir()
            }
    except zipfile.BadZipFile:
        return None


def parse_csv_rows(content: bytes) -> list[list[str]]:
    return [
        row
        for row in csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
        if row
    ]
