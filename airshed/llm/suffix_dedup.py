"""Remove every byte string of 50 bytes that an earlier document holds too.

Each 50-byte window has an anchor, the least hash of the short strings in it,
so equal windows have equal anchors wherever they stand. Stretches of windows
whose anchor occurs in two documents are dealt to shards by anchor. A shard
sorts all its suffixes by Larsson-Sadakane refinement, finds the common
prefixes of neighbours by Kasai's rule, and so knows the first document of
each repeated window. Where one anchor fills several shards, windows of later
shards are looked up in the sorted windows of earlier ones by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.storage import stored
from airshed.llm.words import buffers, mix

SPAN = 50
#: Bytes of the strings whose least hash is a window's anchor.
ANCHOR = 20
#: Bytes of text that one task handles at once, unless one document is longer.
SHARD = 1 << 21
#: Bits of the bitmap of repeated anchors, 16 MB. It only spares work: beyond its capacity more stretches are compared.
BITS = 1 << 27
#: Rows in which the bitmap reaches the driver, each packed by one task.
PAGES = 64


def _words_at(data: np.ndarray, n: int) -> np.ndarray:
    """The eight bytes from each of the first ``n`` places on, as big-endian numbers."""
    return np.ndarray((n,), ">u8", data.tobytes(), strides=(1,)).astype(np.uint64)


def anchored_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: anchor, text, first window, number of windows."""
    n = len(data) - SPAN + 1
    if n <= 0:
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64),) * 3
    eight = _words_at(data, len(data) - 7)
    m = len(data) - ANCHOR + 1
    least = mix(eight[:m] ^ mix(eight[8 : 8 + m] ^ (eight[ANCHOR - 8 : ANCHOR - 8 + m] * np.uint64(0x9E3779B97F4A7C15))))
    del eight
    width, reach = SPAN - ANCHOR + 1, 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    text = np.searchsorted(offsets, np.arange(n), side="right") - 1
    whole = np.flatnonzero(np.arange(n) + SPAN <= offsets[text + 1])
    if not len(whole):
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64),) * 3
    anchor, text = least[whole], text[whole]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(anchor) != 0) | (np.diff(text) != 0)]))
    return anchor[first], text[first], whole[first], np.diff(np.concatenate([first, [len(whole)]]))


def suffix_array(data: np.ndarray) -> np.ndarray:
    """The starts of all suffixes in order, by Larsson-Sadakane refinement.

    Suffixes start sorted by eight bytes. Each round doubles that, sorting only
    groups that are still tied, by the rank of the suffix that follows.
    """
    n = len(data)
    key = _words_at(np.concatenate([data, np.zeros(8, np.uint8)]), n)
    order = np.argsort(key)
    rank, known = _ranks(key[order], order, np.zeros(n, np.int64)), 8
    while known < n:
        tied = np.concatenate([rank[order[1:]] == rank[order[:-1]], [False]])
        tied[1:] |= tied[:-1].copy()
        at = np.flatnonzero(tied)
        if not len(at):
            break
        some = order[at]
        after = some + known
        key = (rank[some].astype(np.uint64) << np.uint64(32)) | np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0).astype(np.uint64)
        by = np.argsort(key)
        order[at] = some[by]
        new = np.concatenate([[True], np.diff(key[by]) != 0])
        rank[some[by]] = at[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))]
        known *= 2
    return order


def _ranks(key: np.ndarray, order: np.ndarray, out: np.ndarray) -> np.ndarray:
    new = np.concatenate([[True], key[1:] != key[:-1]])
    out[order] = np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))
    return out


def common_prefixes(data: np.ndarray, order: np.ndarray, most: int = SPAN, lane: int = 64) -> np.ndarray:
    """Common prefix, up to ``most``, of each suffix in order with the one before it.

    By Kasai's rule, the prefix of the next suffix of the text is shorter by one
    at most, so comparison goes on from there. Lanes of the text advance together.
    """
    n = len(order)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    out = np.zeros(n, np.int64)
    padded = np.concatenate([data, np.zeros(most + 1, np.uint8)])
    starts = np.arange(0, n, lane)
    length = np.zeros(len(starts), np.int64)
    for step in range(min(lane, n)):
        at = starts + step
        if at[-1] >= n:
            at, starts, length = at[:-1], starts[:-1], length[:-1]
        length = np.maximum(length - 1, 0)
        other = before[at]
        length[other < 0] = 0
        live = np.flatnonzero((other >= 0) & (length < most))
        while len(live):
            a, b = at[live] + length[live], other[live] + length[live]
            live = live[(padded[a] == padded[b]) & (a < n) & (b < n)]
            length[live] += 1
            live = live[length[live] < most]
        out[at] = length
    return out[order]


def repeated_windows(data: np.ndarray, window: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Whether each window (by its start) also stands in a document with a smaller id."""
    order = suffix_array(data)
    group = np.cumsum(common_prefixes(data, order) < SPAN)
    own = np.zeros(len(data), np.int64)
    own[order] = group
    own = own[window]
    by = np.lexsort((doc, own))
    new = np.concatenate([[True], np.diff(own[by]) != 0])
    out = np.zeros(len(window), bool)
    out[by] = doc[by] > doc[by][np.maximum.accumulate(np.where(new, np.arange(len(by)), 0))]
    return out


def _strings(data: np.ndarray, window: np.ndarray) -> np.ndarray:
    """The windows as fixed-length strings that compare byte by byte."""
    taken = np.lib.stride_tricks.sliding_window_view(data, SPAN)[window]
    return np.ascontiguousarray(taken).view(f"V{SPAN}").ravel().astype(f"V{SPAN}").view(f"S{SPAN}")


class Earlier:
    """Sorted windows of one anchor from earlier shards, each with its first document."""

    def __init__(self) -> None:
        self.anchor, self.text, self.doc = None, np.zeros(0, f"S{SPAN}"), np.zeros(0, np.int64)

    def holds(self, text: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """Whether each window stands in an earlier shard under a smaller id."""
        if not len(self.text):
            return np.zeros(len(text), bool)
        at = np.minimum(np.searchsorted(self.text, text), len(self.text) - 1)
        return (self.text[at] == text) & (self.doc[at] < doc)

    def add(self, anchor: int, text: np.ndarray, doc: np.ndarray) -> None:
        """Keep windows for the next shard; those of another anchor are no longer needed."""
        if anchor != self.anchor:
            self.anchor, self.text, self.doc = anchor, self.text[:0], self.doc[:0]
        text, doc = np.concatenate([self.text, text]), np.concatenate([self.doc, doc])
        by = np.lexsort((doc, text))
        first = by[np.concatenate([[True], text[by][1:] != text[by][:-1]])]
        self.text, self.doc = text[first], doc[first]


def _pieces(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The rows of a column in pieces of about ``SHARD`` bytes: first row, bytes, offsets."""
    data, offsets = buffers(texts)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SHARD, side="right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def _repeated_anchors(texts: DataFrame) -> np.ndarray:
    """A bitmap of the anchors that stand in two documents or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in _pieces(batch.column("text")):
                anchor, text, _, _ = anchored_runs(data, offsets)
                by = np.lexsort((text, anchor))
                anchor, text = anchor[by], text[by]
                new = np.concatenate([np.ones(min(1, len(by)), bool), np.diff(anchor) != 0])
                also = np.flatnonzero(~new & np.concatenate([np.zeros(min(1, len(by)), bool), np.diff(text) != 0]))
                more = np.zeros(int(new.sum()), np.int64)
                more[(np.cumsum(new) - 1)[also]] = 1
                yield pa.RecordBatch.from_arrays([pa.array(anchor[new].view(np.int64)), pa.array(more + 1)], ["h", "docs"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages: dict[int, np.ndarray] = {}
        for batch in batches:
            page, bit = (batch.column(c).to_numpy() for c in ("page", "bit"))
            for one in np.unique(page).tolist():
                pages.setdefault(one, np.zeros(BITS // PAGES, bool))[bit[page == one]] = True
        packed = pa.array([np.packbits(bits, bitorder="little").tobytes() for bits in pages.values()], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(list(pages), pa.int64()), packed], ["page", "bits"])

    shared = texts.select("text").mapInArrow(count, "h long, docs long").groupBy("h").agg(F.sum("docs").alias("docs")).where("docs > 1")
    places = shared.select(F.expr(f"pmod(h, {BITS}) div {BITS // PAGES}").alias("page"), F.expr(f"pmod(h, {BITS // PAGES})").alias("bit"))
    out = np.zeros((PAGES, BITS // PAGES // 8), np.uint8)
    for row in places.repartition(PAGES, "page").mapInArrow(pack, "page long, bits binary").toLocalIterator():
        out[row.page] = np.frombuffer(row.bits, np.uint8)
    return out.reshape(-1).view(np.uint64)


def _stretches(texts: DataFrame) -> DataFrame:
    """Runs of windows whose anchor is repeated: h, doc, version, first window, windows, bytes."""
    bitmap = _repeated_anchors(texts)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "version"))
            for row, data, offsets in _pieces(batch.column("text")):
                anchor, text, first, n = anchored_runs(data, offsets)
                place = anchor.view(np.int64) % BITS
                keep = (bitmap[place >> 6] >> (place & 63).astype(np.uint64) & np.uint64(1)) == 1
                anchor, text, first, n = anchor[keep], text[keep], first[keep], n[keep]
                size = n + SPAN - 1
                ends = np.concatenate([[0], np.cumsum(size)])
                taken = data[np.arange(ends[-1]) + np.repeat(first - ends[:-1], size)]
                bodies = pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(ends.astype(np.int32).tobytes()), pa.py_buffer(taken.tobytes())])
                columns = [anchor.view(np.int64), ids[row + text], versions[row + text], first - offsets[text], n]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), bodies], ["h", "doc", "version", "first", "n", "body"])

    return texts.mapInArrow(cut, "h long, doc long, version long, first long, n long, body binary")


def _removed(stretches: DataFrame, shard: int) -> DataFrame:
    """Byte ranges (doc, version, low, high) covered by windows that an earlier document holds."""

    def solve(table: pa.Table, earlier: Earlier, more: bool = False) -> pa.RecordBatch:
        h, doc, version, first, n = (table.column(c).to_numpy() for c in ("h", "doc", "version", "first", "n"))
        body = table.column("body").combine_chunks()
        # rows come by id, so the first of equal stretches makes the later ones go whole
        code = body.dictionary_encode().indices.to_numpy()
        _, lead, back = np.unique(code, return_index=True, return_inverse=True)
        later = doc > doc[lead[back]]
        # a stretch alone with its anchor has nothing else to be compared with
        bodies = np.bincount(np.unique(h[lead], return_inverse=True)[1])
        alone = np.repeat(bodies, np.diff(np.concatenate([np.flatnonzero(np.concatenate([[True], h[1:] != h[:-1]])), [len(h)]]))) == 1
        rest = np.flatnonzero(~later & (~alone | (h == h[-1]) | (h == (earlier.anchor if earlier.anchor is not None else h[-1]))))
        whole = [doc[later], version[later], first[later], first[later] + n[later] + SPAN - 1]
        if not len(rest):
            return pa.RecordBatch.from_arrays([*map(pa.array, whole)], ["doc", "version", "low", "high"])
        h, doc, version, first, n = h[rest], doc[rest], version[rest], first[rest], n[rest]
        data, offsets = buffers(body.take(pa.array(rest)))
        row = np.repeat(np.arange(len(n)), n)
        inner = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        window, owner = offsets[row] + inner, doc[row]
        gone = repeated_windows(data, window, owner)
        old = np.flatnonzero(h[row] == earlier.anchor) if earlier.anchor is not None else np.zeros(0, int)
        if len(old):
            gone[old] |= earlier.holds(_strings(data, window[old]), owner[old])
        last = np.flatnonzero(h[row] == h[-1])
        if more:
            earlier.add(h[-1], _strings(data, window[last]), owner[last])
        place = first[row] + inner
        at = np.flatnonzero(gone)
        new = np.concatenate([np.ones(min(1, len(at)), bool), (np.diff(place[at]) != 1) | (np.diff(row[at]) != 0)])
        low = at[new]
        high = at[np.concatenate([new[1:], np.ones(min(1, len(at)), bool)])]
        part = owner[low], version[row[low]], place[low], place[high] + SPAN
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(whole, part, strict=True)], ["doc", "version", "low", "high"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        earlier, held, size, step = Earlier(), [], 0, max(1, shard // 512)
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                held.append(part)
                size += part.nbytes
                if size < 2 * shard:
                    continue
                table = pa.Table.from_batches(held)
                h = table.column("h").to_numpy()
                end = int(np.searchsorted(h, h[-1]))
                # an anchor that fills a whole shard goes on in the next one
                yield solve(table.slice(0, end or len(h)), earlier, more=not end)
                held = table.slice(end or len(h)).to_batches()
                size = sum(b.nbytes for b in held)
        if sum(b.num_rows for b in held):
            yield solve(pa.Table.from_batches(held), earlier)

    return stretches.repartition("h").sortWithinPartitions("h", "doc").mapInArrow(run, "doc long, version long, low long, high long")


def drop_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shard: int = SHARD) -> DataFrame:
    """Per row ``id_col``, n_bytes, n_removed, n_spans and kept, the bytes that remain.

    A byte goes if a string of 50 bytes that covers it also starts in a
    document with a smaller id, as the texts were given. n_spans counts the
    maximal runs removed. Ids are whole numbers; rows with one id count as one
    document's versions and do not remove each other's bytes, and rows with a
    null id keep all. Null and empty texts and those under 50 bytes keep all.
    Other columns of ``docs`` are ignored. ``shard`` is the number of bytes
    whose suffixes are sorted together; it does not change the result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # an id may have several texts, so id and version name one together
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("version"), text.alias("text"))
    # a later copy of a whole text goes whole; only what is left needs a closer look
    digests = texts.where("id is not null").select("id", "version", F.sha2("text", 256).alias("digest"))
    # stored, so that the join can split a digest that very many rows share
    first = stored(digests.groupBy("digest").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most"))
    copies = stored(digests.join(first, "digest").where("id > least").select("id", "version").distinct())
    fresh = texts.join(copies, ["id", "version"], "left_anti").where("id is not null")
    ranges = stored(_removed(_stretches(fresh), shard).groupBy(F.col("doc").alias("id"), "version").agg(F.collect_list(F.struct("low", "high")).alias("ranges")))
    rows = texts.join(copies.withColumn("copy", F.lit(True)), ["id", "version"], "left").join(ranges, ["id", "version"], "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = buffers(batch.column("text"))
            kept, removed, spans = [], [], []
            for i, found in enumerate(batch.column("ranges")):
                own = data[offsets[i] : offsets[i + 1]]
                edge = np.zeros(len(own) + 1, np.int64)
                if batch.column("copy")[i].as_py() and len(own) >= SPAN:
                    edge[0], edge[-1] = 1, -1
                elif found.is_valid:
                    low, high = (found.values.field(k).to_numpy() for k in (0, 1))
                    np.add.at(edge, low, 1)
                    np.add.at(edge, high, -1)
                gone = np.cumsum(edge)[:-1] > 0
                kept.append(own[~gone].tobytes())
                removed.append(int(gone.sum()))
                spans.append(int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum()))
            columns = [batch.column("id"), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, [id_col, "n_bytes", "n_removed", "n_spans", "kept"])

    return rows.select("id", "text", "copy", "ranges").mapInArrow(cut, f"`{id_col}` long, n_bytes long, n_removed long, n_spans long, kept binary")
