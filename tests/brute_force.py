"""Plain Python reference loaders and algorithms, written for clarity and small inputs."""

from __future__ import annotations

import csv
import hashlib
import io
import json
import math
import re
import zipfile
from collections import Counter
from collections.abc import Hashable, Iterable, Mapping

import numpy as np

from docklane.sources.raw import TRIP_COLUMNS

Links = Mapping[tuple[str, str], int]


def read_zip_entries(content: bytes) -> list[tuple[str, bytes]] | None:
    """Return the name and bytes of each zip entry, or None if any of the archive is corrupt."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        return [(entry.filename, archive.read(entry)) for entry in archive.infolist()]
    except zipfile.BadZipFile:
        return None


def landing(archives: Iterable[dict]) -> tuple[list[tuple], dict[str, bytes]]:
    """Return the CSV members of the monthly archives and the final content of each landing path."""
    members, files, member_by_path = [], {}, {}
    for archive in sorted(archives, key=lambda row: row["archive_key"]):
        key = archive["archive_key"]
        key_match = re.fullmatch(
            r"(JC-)?([0-9]{6})-[a-z0-9]+-tripdata(\.csv)?\.zip", key
        )
        if not key_match or not "202406" <= key_match[2] <= "209912":
            continue
        city = "jc" if key_match[1] else "nyc"
        for index, (name, content) in enumerate(
            read_zip_entries(archive["zip_bytes"]) or []
        ):
            if re.fullmatch(r"(?!__MACOSX).*\.[cC][sS][vV]", name):
                path = f"trips/{city}/{name.rpartition('/')[2]}"
                digest = hashlib.sha256(content).hexdigest()
                members.append((key, index, name, city, path, len(content), digest))
                files[path], member_by_path[path] = content, members[-1]
    return [(*member, member in member_by_path.values()) for member in members], files


def parse_csv_records(files: Iterable[dict]) -> list[dict]:
    """Parse raw trip records from whole CSV files, using each file's own header."""
    records = []
    for file in files:
        if not re.search(r"/trips/[^/]+/[^/]+\.csv$", file["file_path"]):
            continue
        lines = re.split(r"\r?\n", file["body"].removeprefix("\N{BYTE ORDER MARK}"))
        header, *rows = [
            next(csv.reader([line])) for line in lines if line.strip()
        ] or [[]]
        names = [name.lower() for name in header]
        for row in rows:
            padded = row + [""] * len(names)
            record = {
                c: padded[names.index(c)] or None for c in TRIP_COLUMNS if c in names
            }
            records.append(record | {"source_path": file["file_path"]})
    return records


def parse_stations(payload: str | None) -> list | None:
    """Return the ``data.stations`` list of a feed response, or None if missing or malformed."""
    try:
        stations = json.loads(payload)["data"]["stations"]
    except (ValueError, TypeError, KeyError):
        return None
    return stations if isinstance(stations, list) else None


def distance_m(first: tuple[float, float], second: tuple[float, float]) -> float:
    """Compute the great-circle distance in metres from the chord length between two positions."""

    def to_unit_vector(lat: float, lon: float) -> tuple[float, float, float]:
        lat, lon = math.radians(lat), math.radians(lon)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    chord = math.dist(to_unit_vector(*first), to_unit_vector(*second))
    return 2 * 6_371_000 * math.asin(min(chord / 2, 1))


def components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    groups = {node: {node} for node in nodes}
    for first, second in edges:
        merged = groups[first] | groups[second]
        groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def page_rank(edges: Links, damping: float = 0.85) -> dict[str, float]:
    """Compute exact PageRank by solving for the stationary distribution."""
    nodes = sorted({node for edge in edges for node in edge})
    weights = np.array(
        [[edges.get((src, dst), 0) for dst in nodes] for src in nodes], float
    )
    weights[weights.sum(axis=1) == 0] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(np.eye(len(nodes)) - damping * transitions.T, teleport),
        )
    )


def shortest_paths(costs: Links, source: str) -> dict[str, tuple[int, int]]:
    """Return the minimum cost to each reachable node and the fewest hops at that cost."""
    best = {source: (0, 0)}
    for _ in costs:
        for (src, dst), cost in costs.items():
            if src in best:
                candidate = best[src][0] + cost, best[src][1] + 1
                best[dst] = min(best.get(dst, candidate), candidate)
    return best


def compute_modularity(edges: Links, community: Mapping[str, str]) -> float:
    """Compute weighted modularity at resolution 1, ignoring edge direction and self-loops."""
    internal_weight, volumes = 0, Counter()
    for (src, dst), weight in edges.items():
        if src != dst:
            internal_weight += 2 * weight * (community[src] == community[dst])
            volumes[community[src]] += weight
            volumes[community[dst]] += weight
    total = volumes.total()
    return internal_weight / total - sum(
        (volume / total) ** 2 for volume in volumes.values()
    )


def compute_roc_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    """Return the probability that a positive scores above a negative; ties count as half."""
    score_diffs = scores[labels][:, None] - scores[~labels][None, :]
    return float(np.mean(np.sign(score_diffs)) + 1) / 2
