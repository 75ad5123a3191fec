"""Hierarchical navigable small-world graph of unit vectors, searched for many queries at once.

A layer is an array with the neighbours of each node in a row, filled up by -1.
The nodes of a layer come first in the layer below it.
"""

from __future__ import annotations

import numpy as np

LINKS = 24  # neighbours of a node
BEAM = 48  # nodes kept in a search while building
THIN = 16  # each layer has one in THIN nodes of the layer below
TOP = 1_024  # nodes of the highest layer at most
KNOWN = 16_384  # so many nodes of a layer are linked by comparing all, which matrix products do faster than searches
BATCH = 512
GATHERED = 1 << 18  # vectors copied at once to be compared, so a wide beam takes no more memory than a narrow one


def select_links(vectors: np.ndarray, own: np.ndarray, near: np.ndarray, sims: np.ndarray) -> np.ndarray:
    """Of the candidates of each node (sorted by similarity), those that no chosen one is nearer to than the node is."""
    there = vectors[near]
    between = there @ there.transpose(0, 2, 1)
    chosen = np.zeros(near.shape, dtype=bool)
    valid = (near >= 0) & (near != own[:, None])
    for k in range(near.shape[1]):
        hidden = (chosen[:, :k] & (between[:, k, :k] > sims[:, k, None])).any(axis=1)
        chosen[:, k] = valid[:, k] & ~hidden & (chosen.sum(axis=1) < LINKS)
    # The nearest others fill what is left, so that dense groups stay linked inside.
    rank = np.where(chosen, 0, np.where(valid, 1, 2)) * near.shape[1] + np.arange(near.shape[1])
    order = np.argsort(rank, axis=1)[:, :LINKS]
    links = np.full((len(near), LINKS), -1, dtype=np.int32)
    links[:, :order.shape[1]] = np.where(np.take_along_axis(valid, order, 1), np.take_along_axis(near, order, 1), -1)
    return links


def search_layer(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray,
                 beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest nodes found for each query, and their similarities, best first; -1 fills up."""
    rows = np.arange(len(queries))
    seen = np.zeros((len(queries), len(links) + 1), dtype=bool)  # the last column stands for -1
    seen[:, -1] = True
    ids = np.full((len(queries), beam), -1, dtype=np.int64)
    sims = np.full((len(queries), beam), -2.0, dtype=np.float32)
    ids[:, 0], sims[:, 0] = entry, np.einsum("bf,bf->b", queries, vectors[entry])
    seen[rows, entry] = True
    open_ = ids >= 0
    live, width = rows, max(2, beam // 16)
    while len(live):
        # Expand the best few unexpanded nodes of each beam.
        turn = np.argsort(~open_[live], axis=1, kind="stable")[:, :width]
        take = np.take_along_axis(open_[live], turn, 1)
        nodes = np.where(take, np.take_along_axis(ids[live], turn, 1), -1)
        open_[live[:, None], turn] = False
        near = np.where(nodes[:, :, None] >= 0, links[nodes], -1).reshape(len(live), -1)
        near.sort(axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[seen[live[:, None], near]] = -1
        seen[live[:, None], near] = True
        new = np.empty(near.shape, dtype=np.float32)
        step = max(1, GATHERED // near.shape[1])
        for k in range(0, len(live), step):
            new[k:k + step] = (vectors[near[k:k + step]] @ queries[live[k:k + step]][:, :, None])[:, :, 0]
        new[near < 0] = -2.0
        all_sims = np.concatenate([sims[live], new], axis=1)
        best = np.argsort(-all_sims, axis=1, kind="stable")[:, :beam]
        sims[live] = np.take_along_axis(all_sims, best, 1)
        ids[live] = np.take_along_axis(np.concatenate([ids[live], near], axis=1), best, 1)
        open_[live] = np.take_along_axis(np.concatenate([open_[live], near >= 0], axis=1), best, 1)
        live = live[open_[live].any(axis=1)]
    return ids, sims


def descend(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
    """A near node of the lowest given layer for each query, found through the layers above it."""
    entry = np.zeros(len(queries), dtype=np.int64)
    for links in layers:
        entry = search_layer(vectors, links, queries, entry, 8)[0][:, 0]
    return entry


def nearest(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The BEAM nearest nodes of each node among all, and their similarities, best first."""
    ids, sims = [], []
    for k in range(0, len(vectors), BATCH):
        among = vectors[k:k + BATCH] @ vectors.T
        near = np.argpartition(-among, min(BEAM, len(vectors)) - 1, axis=1)[:, :BEAM]
        found = np.take_along_axis(among, near, 1)
        order = np.argsort(-found, axis=1, kind="stable")
        ids.append(np.take_along_axis(near, order, 1))
        sims.append(np.take_along_axis(found, order, 1))
    return np.concatenate(ids), np.concatenate(sims)


def build(vectors: np.ndarray) -> list[np.ndarray]:
    """Layers from the top down for vectors in random order."""
    sizes = [len(vectors)]
    while sizes[-1] > TOP:
        sizes.append(max(1, sizes[-1] // THIN))
    layers: list[np.ndarray] = []
    for size in reversed(sizes):
        links = np.full((size, LINKS), -1, dtype=np.int32)
        done = min(size, KNOWN)
        near, sims = nearest(vectors[:done])
        for k in range(0, done, BATCH):
            own = np.arange(k, min(k + BATCH, done))
            links[own] = select_links(vectors, own, near[own], sims[own])
        _link_back(vectors, links, np.arange(done))
        while done < size:
            batch = np.arange(done, min(size, done + BATCH))
            among = vectors[batch] @ vectors[batch].T
            near = np.argsort(-among, axis=1, kind="stable")[:, :BEAM]
            sims = np.take_along_axis(among, near, 1)
            near = near + done
            entry = descend(vectors, layers, vectors[batch])
            entry = np.where(entry < done, entry, 0)
            old, old_sims = search_layer(vectors, links[:done], vectors[batch], entry, BEAM)
            near, sims = np.concatenate([near, old], axis=1), np.concatenate([sims, old_sims], axis=1)
            best = np.argsort(-sims, axis=1, kind="stable")[:, :BEAM]
            near, sims = np.take_along_axis(near, best, 1), np.take_along_axis(sims, best, 1)
            links[batch] = select_links(vectors, batch, near, sims)
            _link_back(vectors, links, batch)
            done = int(batch[-1]) + 1
        layers.append(links)
    return layers


def _link_back(vectors: np.ndarray, links: np.ndarray, batch: np.ndarray) -> None:
    """Let the neighbours of new nodes know them, keeping the best links of each."""
    source, target = np.repeat(batch, LINKS), links[batch].ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    nodes, first = np.unique(target, return_index=True)
    place = np.arange(len(target)) - np.repeat(first, np.diff(np.append(first, len(target))))
    fits = place < LINKS
    more = np.full((len(nodes), LINKS), -1, dtype=np.int64)
    more[np.searchsorted(nodes, target[fits]), place[fits]] = source[fits]
    near = np.concatenate([links[nodes], more], axis=1)
    near.sort(axis=1)
    near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
    for k in range(0, len(nodes), BATCH):
        own, among = nodes[k:k + BATCH], near[k:k + BATCH]
        sims = np.where(among >= 0, (vectors[among] @ vectors[own][:, :, None])[:, :, 0], -2.0)
        best = np.argsort(-sims, axis=1, kind="stable")
        links[own] = select_links(vectors, own, np.take_along_axis(among, best, 1), np.take_along_axis(sims, best, 1))
