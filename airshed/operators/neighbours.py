"""Neighbourhoods within one group of rows, as numpy arrays.

Spark deals the rows out by day or by a piece of the ground; these helpers
compare the sites of one such group without a row for every pair of them.
"""

from __future__ import annotations

import itertools
import math

import numpy as np

from airshed.functions.geo import EARTH_RADIUS_KM, chord_for_distance

#: Distances that are held at once.
MAX_DISTANCES = 1_000_000
#: Bits of a cell's number for each of its three coordinates.
CELL_BITS = 20
#: From a cell to itself and to all cells that can have a site within the radius, and the half of them that lies ahead.
AROUND = [(x << 2 * CELL_BITS) + (y << CELL_BITS) + z for x, y, z in itertools.product(range(-2, 3), repeat=3)]
AHEAD = [step for step in AROUND if step > 0]


def distances_km(lat1: np.ndarray, long1: np.ndarray, lat2: np.ndarray, long2: np.ndarray) -> np.ndarray:
    """Great-circle distances between places in degrees."""
    p1, p2 = np.radians(lat1), np.radians(lat2)
    h = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin((np.radians(long2) - np.radians(long1)) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(h, 1.0)))


def cell_numbers(lat: np.ndarray, long: np.ndarray, radius_km: float) -> np.ndarray:
    """Each place's cell in a grid so fine that all places of a cell are within the radius of each other."""
    side = chord_for_distance(radius_km) / math.sqrt(3.0)
    if side < 2.0 ** (1 - CELL_BITS):
        raise ValueError(f"radius_km must be 0.025 or more, not {radius_km}")
    p, q = np.radians(lat), np.radians(long)
    x, y, z = (np.floor(v / side).astype(np.int64) + (1 << CELL_BITS - 1) for v in (np.cos(p) * np.cos(q), np.cos(p) * np.sin(q), np.sin(p)))
    return (x << 2 * CELL_BITS) + (y << CELL_BITS) + z


class Cells:
    """Places sorted by cell: ``numbers`` of the occupied cells, and where each one's places start and how many they are."""

    def __init__(self, lat: np.ndarray, long: np.ndarray, radius_km: float):
        self.lat, self.long = np.unique(np.column_stack([lat, long]), axis=0).T
        numbers = cell_numbers(self.lat, self.long, radius_km)
        order = np.argsort(numbers, kind="stable")
        self.lat, self.long = self.lat[order], self.long[order]
        self.numbers, self.start, self.size = np.unique(numbers[order], return_index=True, return_counts=True)


def linked_cells(a: Cells, b: Cells, radius_km: float, steps: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the cells of ``a`` and ``b`` that are ``steps`` apart and have places within the radius of each other."""
    none = np.empty(0, np.int64)
    if not len(a.numbers) or not len(b.numbers):
        return none, none
    wanted = a.numbers[None, :] + np.array(steps)[:, None]
    at = np.minimum(np.searchsorted(b.numbers, wanted), len(b.numbers) - 1)
    step, i = np.nonzero(b.numbers[at] == wanted)
    j = at[step, i]
    linked = a.numbers[i] == b.numbers[j]
    # Each place of a cell of a is compared with all places of the other cell, a bounded number at a time.
    pair = np.repeat(np.flatnonzero(~linked), a.size[i[~linked]])
    place = a.start[i[pair]] + np.arange(len(pair)) - np.searchsorted(pair, pair)
    ends = np.cumsum(b.size[j[pair]])
    begin = 0
    while begin < len(pair):
        end = max(begin + 1, int(np.searchsorted(ends, (ends[begin - 1] if begin else 0) + MAX_DISTANCES, "right")))
        now, sizes = pair[begin:end], b.size[j[pair[begin:end]]]
        row = np.repeat(np.arange(len(now)), sizes)
        other = b.start[j[now]][row] + np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        own = place[begin:end][row]
        near = distances_km(a.lat[own], a.long[own], b.lat[other], b.long[other]) <= radius_km
        linked[now[row[near]]] = True
        begin = end
    return i[linked], j[linked]


def group_numbers(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest node that it hangs together with by the links from ``a`` to ``b``."""
    group = np.arange(n)
    while (group[a] != group[b]).any():
        np.minimum.at(group, np.maximum(group[a], group[b]), np.minimum(group[a], group[b]))
        while (group[group] != group).any():
            group = group[group]
    return group


def estimates_from_around(lat: np.ndarray, long: np.ndarray, total: np.ndarray, count: np.ndarray, wanted: np.ndarray, radius_km: float) -> tuple[np.ndarray, np.ndarray]:
    """Estimates for the sites ``wanted``, and from how many readings each is made.

    ``total`` and ``count`` have a row per site and a column per day. Readings of
    the site itself come first; else those within the radius are weighted by
    1 / distance squared, which is one matrix product for all days.
    """
    finite = np.isfinite(total)
    plain, odd = np.where(finite, total, 0.0), np.argwhere(~finite)
    value, used = np.empty((len(wanted), total.shape[1])), np.empty((len(wanted), total.shape[1]))
    step = max(1, MAX_DISTANCES // len(lat))
    for begin in range(0, len(wanted), step):
        some = wanted[begin : begin + step]
        apart = distances_km(lat[some, None], long[some, None], lat, long)
        near = apart <= radius_km
        # Different coordinates can be so close that their distance rounds to zero.
        weight = np.where(near, 1.0 / np.maximum(apart, 1e-6) ** 2, 0.0)
        weight[np.arange(len(some)), some] = 0.0
        around = weight @ plain
        for site, day in odd:
            around[weight[:, site] > 0, day] += total[site, day]
        with np.errstate(divide="ignore", invalid="ignore"):
            value[begin : begin + step] = np.where(count[some] > 0, total[some] / count[some], around / (weight @ count))
        used[begin : begin + step] = near.astype(float) @ count
    return value, used
