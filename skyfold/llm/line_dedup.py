"""Fuzzy line deduplication: near-equal lines are kept once in the whole corpus."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfold import session
from skyfold.llm.components import components
from skyfold.llm.words import LOWER, mixed, small_batches, text_words

#: Lines of fewer bytes only count as repeats when equal: there, one letter or digit can change the meaning.
SHORT = 20
#: Bytes of an n-gram.  Lines are compared when all ROWS minima of one of BANDS bands of their sketches are equal.
GRAM, ROWS, BANDS = 5, 5, 24
#: Least edit similarity of a link, in percent.
SIMILARITY = 90
#: Lower-cases A-Z and turns ASCII punctuation into spaces; line ends stay.
PLAIN = bytes(int(LOWER[c]) if c > 127 or c == 10 or chr(c).isalnum() else 32 for c in range(256))
#: The same, with all digits alike.
NORMAL = bytes(48 if 48 <= c <= 57 else PLAIN[c] for c in range(256))
#: Places of a sketch that a line keeps one bit of, in two numbers, and the most bits in which compared lines
#: may differ: unrelated lines differ in about half, near ones in a quarter at most.
BITS, BITS_APART = ROWS * BANDS, 47
#: Keys that a task gathers before it looks for shared ones.
HELD = 1 << 21
#: Characters of the runs by which two lines are laid side by side.
RUN = 6
PLACES = "doc_id long, line_no int, line long, size int, low long, high long"


def sketches(texts: list[bytes]) -> np.ndarray:
    """MinHash sketches: two texts agree in a place as often as their n-grams overlap (Jaccard).

    Each n-gram is hashed into one place of the sketch, which keeps the least
    hash; texts that leave places empty are hashed again, until all are filled.
    Every text needs at least GRAM bytes.
    """
    places = ROWS * BANDS
    data = np.frombuffer(b"".join(texts), np.uint8).astype(np.uint64)
    sizes = np.array([len(t) for t in texts])
    grams = np.zeros(len(data) - GRAM + 1, np.uint64)
    for k in range(GRAM):
        grams = grams << np.uint64(8) | data[k : k + len(grams)]
    text = np.repeat(np.arange(len(texts)), sizes)
    inside = np.arange(len(grams)) + GRAM <= np.cumsum(sizes)[text[: len(grams)]]
    grams, text = grams[inside], text[: len(grams)][inside]
    empty = np.uint64((1 << 64) - 1)
    least = np.full((len(texts), places), empty)
    turn, gaps = 0, np.arange(len(texts))
    while len(grams):
        codes = mixed(grams + np.uint64(turn << 40))
        place = (codes >> np.uint64(32)) * np.uint64(places) >> np.uint64(32)
        np.minimum.at(least.ravel(), text * places + place.astype(np.int64), np.uint64(turn << 32) | codes & np.uint64(0xFFFFFFFF))
        gaps = gaps[(least[gaps] == empty).any(axis=1)]
        unfilled = np.zeros(len(texts), bool)
        unfilled[gaps] = True
        left = unfilled[text]
        grams, text, turn = grams[left], text[left], turn + 1
        if turn == 8:  # what still has gaps is short or repeats itself; repeats change nothing
            order = np.lexsort((grams, text))
            grams, text = grams[order], text[order]
            new = (np.diff(text, prepend=-1) != 0) | (np.diff(grams, prepend=grams[:1]) != 0)
            grams, text = grams[new], text[new]
    return least


def _bands(least: np.ndarray) -> np.ndarray:
    """One hash for each band of the sketches."""
    least = least.reshape(len(least), BANDS, ROWS)
    total = np.zeros(least.shape[:2], np.uint64)
    for k in range(ROWS):
        total = mixed(total * np.uint64(3) + least[:, :, k])
    return total >> np.uint64(32)


def _normal_lines(batch: pa.RecordBatch) -> tuple[list[int], list[int], list[bytes]]:
    """Document, number and normalised text of every line with a letter or digit."""
    docs, numbers, texts = [], [], []
    for doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
        plain = (value or b"").translate(PLAIN)
        for k, (line, exact) in enumerate(zip(plain.translate(NORMAL).split(b"\n"), plain.split(b"\n"))):
            text = b" ".join(line.split())
            if text:
                docs.append(doc_id)
                numbers.append(k)
                texts.append(text if len(text) >= SHORT else b" ".join(exact.split()))
    return docs, numbers, texts


def _packed(line: np.ndarray, bands: np.ndarray, tasks: int) -> tuple[np.ndarray, list[bytes], list[bytes]]:
    """The band keys of different lines and the lines that have them, packed for each task that will compare them."""
    keys = (bands + (np.arange(BANDS, dtype=np.uint64) << np.uint64(32))).ravel()
    task = (mixed(keys) % np.uint64(tasks)).astype(np.int32)
    order = np.argsort(task, kind="stable")
    at = np.flatnonzero(np.diff(task[order], prepend=-1))
    # Five bytes hold a key.
    keys = np.ascontiguousarray(keys.astype("<u8")[order].view(np.uint8).reshape(-1, 8)[:, :5])
    lines = np.repeat(line, BANDS)[order]
    ends = [*at[1:].tolist(), len(order)]
    parts = list(zip(at.tolist(), ends))
    return task[order][at], [keys[lo:hi].tobytes() for lo, hi in parts], [lines[lo:hi].tobytes() for lo, hi in parts]


def _lines(tasks: int):
    """Gives every line's place, dealt over the tasks, and the packed band keys."""

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, rows=500, size=4 << 20):
            docs, numbers, texts = _normal_lines(batch)
            if not docs:
                continue
            words, bounds = text_words(pa.array(texts, pa.binary()), fold_case=False)
            place = np.arange(len(words)) - np.repeat(bounds[:-1], np.diff(bounds))
            line = np.add.reduceat(words * (2 * place.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)), bounds[:-1]).view(np.int64)
            different, first, which = np.unique(line, return_index=True, return_inverse=True)
            long = np.array([len(texts[k]) >= SHORT for k in first])
            bits, to, keys, lines = np.zeros((len(different), 2), np.int64), [], [], []
            if long.any():
                least = sketches([texts[k] for k in first[long]])
                bits[long] = ((least & np.uint64(1)).astype(np.int64).reshape(-1, 2, BITS // 2) << np.arange(BITS // 2)).sum(axis=2)
                to, keys, lines = _packed(different[long], _bands(least), tasks)
            sizes = [len(t.decode("utf-8", "replace")) for t in texts]
            even = (np.arange(len(docs)) + docs[0]) % tasks
            columns = [pa.array(docs, pa.int64()), pa.array(numbers, pa.int32()), pa.array(line), pa.array(sizes, pa.int32()), *map(pa.array, bits[which].T)]
            own = [pa.array(even.astype(np.int32)), *columns, *[pa.nulls(len(docs), pa.binary())] * 2]
            names = ["task", "doc_id", "line_no", "line", "size", "low", "high", "keys", "lines"]
            yield pa.RecordBatch.from_arrays(own, names=names)
            if len(to):
                yield pa.RecordBatch.from_arrays([pa.array(to), *(pa.nulls(len(to), c.type) for c in columns), pa.array(keys), pa.array(lines)], names=names)

    return lines


def _shared_keys(keys: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sort by key and line, without repeats; also tells which rows are the first and the last of their key."""
    order = np.lexsort((lines, keys))
    keys, lines = keys[order], lines[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (lines[1:] != lines[:-1])
    keys, lines = keys[new], lines[new]
    edge = np.ones(len(keys) + 1, bool)
    edge[1:-1] = keys[1:] != keys[:-1]
    return keys, lines, edge[:-1], edge[1:]


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passes on the places of lines and gives every key that several lines share, with these lines.

    Of a key that very many lines share, only the first and the last are held.
    """
    names = ["doc_id", "line_no", "line", "size", "low", "high", "key"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int64()]

    def rows(keys: np.ndarray, lines: np.ndarray) -> pa.RecordBatch:
        columns = [pa.array(lines) if name == "line" else pa.nulls(len(keys), kind) for name, kind in zip(names, types)]
        return pa.RecordBatch.from_arrays([*columns, pa.array(keys.astype(np.int64))], names=names)

    keys, lines = np.empty(0, np.uint64), np.empty(0, np.int64)
    packs, waiting = [], 0
    for batch in chain(batches, [None]):
        if batch is not None:
            own = batch.filter(batch.column("keys").is_null())
            if own.num_rows:
                yield pa.RecordBatch.from_arrays([*own.columns[1:7], pa.nulls(own.num_rows, pa.int64())], names=names)
            more = batch.filter(batch.column("keys").is_valid())
            packs += zip(more.column("keys").to_pylist(), more.column("lines").to_pylist())
            waiting += more.column("lines").nbytes // 8
            if waiting < max(HELD, len(keys)):
                continue
        wide = np.zeros((sum(len(k) for k, _ in packs) // 5, 8), np.uint8)
        wide[:, :5] = np.frombuffer(b"".join(k for k, _ in packs), np.uint8).reshape(-1, 5)
        more_lines = np.frombuffer(b"".join(x for _, x in packs), np.int64)
        keys, lines, first, last = _shared_keys(np.concatenate([keys, wide.view("<u8").ravel()]), np.concatenate([lines, more_lines]))
        packs, waiting = [], 0
        inner = ~(first | last) if batch is not None else ~(first & last)
        for lo in range(0, len(found := np.flatnonzero(inner)), 1 << 16):
            yield rows(keys[found[lo : lo + (1 << 16)]], lines[found[lo : lo + (1 << 16)]])
        keys, lines = keys[~inner], lines[~inner]


def _line_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, rows=500, size=4 << 20):
        docs, numbers, texts = _normal_lines(batch)
        yield pa.RecordBatch.from_arrays(
            [pa.array(docs, pa.int64()), pa.array(numbers, pa.int32()), pa.array(texts, pa.binary())], names=["doc_id", "line_no", "text"]
        )


def edit_distance(left: str, right: str, most: int | None = None) -> int:
    """Levenshtein distance, with a column of the table as bits of two integers.

    With ``most``, counting stops once the distance must be greater, at some number above it.
    """
    places: dict[str, int] = {}
    for k, char in enumerate(left):
        places[char] = places.get(char, 0) | 1 << k
    full, top, score = (1 << len(left)) - 1, 1 << max(0, len(left) - 1), len(left)
    if not left:
        return len(right)
    up, down = full, 0
    limit = (most or 0) + len(right)
    for char in right:
        equal = places.get(char, 0)
        across = (((equal & up) + up) ^ up) | equal | down
        rise, fall = (down | ~(across | up)) & full, up & across
        score += bool(rise & top) - bool(fall & top)
        limit -= 1  # each further letter lowers the score by one at most
        if most is not None and score > limit:
            return score
        rise, fall = (rise << 1 | 1) & full, fall << 1 & full
        up, down = (fall | ~((equal | down) | rise)) & full, rise & (equal | down)
    return score


def _equal_start(a: np.ndarray, b: np.ndarray) -> int:
    size = min(len(a), len(b))
    other = a[:size] != b[:size]
    return int(other.argmax()) if other.any() else size


def without_equal_ends(left: str, right: str) -> tuple[str, str]:
    """Cut off the start and end that both texts share; their edit distance stays the same."""
    a, b = (np.frombuffer(t.encode("utf-32-le", "surrogatepass"), np.uint32) for t in (left, right))
    head = _equal_start(a, b)
    tail = _equal_start(a[head:][::-1], b[head:][::-1])
    return left[head : len(left) - tail], right[head : len(right) - tail]


def _runs(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different runs of RUN characters as hashes, and where each first stands."""
    size = len(points) - RUN + 1
    codes = points[:size].astype(np.uint64)
    for k in range(1, RUN):
        codes = codes * np.uint64(0x9E3779B97F4A7C15) + points[k : k + size]
    return np.unique(codes, return_index=True)


def distance_bounds(left: str, right: str, most: int) -> tuple[int, int]:
    """Quick bounds of the edit distance of two texts, good enough to settle most pairs that are
    clearly within or beyond ``most``.

    An edit changes at most RUN runs, so missing runs give the lower bound.  The upper
    one is the cost of an alignment that keeps the shared runs in place.
    """
    a, b = (np.frombuffer(t.encode("utf-32-le", "surrogatepass"), np.uint32) for t in (left, right))
    least, highest = abs(len(a) - len(b)), max(len(a), len(b))
    if min(len(a), len(b)) < RUN:
        return least, highest
    (runs, at), (runs2, at2) = _runs(a), _runs(b)
    _, i, j = np.intersect1d(runs, runs2, assume_unique=True, return_indices=True)
    least = max(least, -(-(max(len(runs), len(runs2)) - len(i)) // RUN))
    if least > most or not len(i):
        return least, highest
    i, j = at[i], at2[j]
    close = np.abs(i - j) <= most
    i, j = i[close], j[close]
    order = np.argsort(i)
    i, j = i[order], j[order]
    rising = np.ones(len(j), bool)
    rising[1:] = j[1:] > np.maximum.accumulate(j)[:-1]
    i, j = (np.concatenate(([-1], x[rising], [size])) for x, size in ((i, len(a)), (j, len(b))))
    gap, gap2 = np.diff(i) - 1, np.diff(j) - 1
    same = np.minimum(np.minimum(gap, gap2), RUN - 1)  # the rest of each run is equal, too
    same[0] = 0
    return least, min(highest, int((np.maximum(gap, gap2) - same).sum()))


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for a, b, left, right in zip(*(batch.column(i).to_pylist() for i in range(4))):
            x, y = left.decode("utf-8", "replace"), right.decode("utf-8", "replace")
            most = (100 - SIMILARITY) * max(len(x), len(y)) // 100
            x, y = without_equal_ends(x, y)
            least, highest = distance_bounds(x, y, most)
            if highest <= most or least <= most and edit_distance(x, y, most) <= most:
                out.append((a, b))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names=["a", "b"])


def _near(left: str, right: str) -> Column:
    """Whether the lengths and sketches of two lines (structs) allow the edit similarity of a link."""
    size, size2 = F.col(f"{left}.size"), F.col(f"{right}.size")
    apart = sum(F.bit_count(F.col(f"{left}.{half}").bitwiseXOR(F.col(f"{right}.{half}"))) for half in ("low", "high"))
    return (100 * F.abs(size - size2) <= (100 - SIMILARITY) * F.greatest(size, size2)) & (apart <= BITS_APART)


def _ordered(pairs: DataFrame) -> DataFrame:
    """The near ones of pairs of lines (structs), as a and b."""
    near = pairs.where((F.col("line.line") != F.col("line2.line")) & _near("line", "line2"))
    return near.select(F.least("line.line", "line2.line").alias("a"), F.greatest("line.line", "line2.line").alias("b")).distinct()


def _pairs_with_ends(candidates: DataFrame) -> DataFrame:
    """Pairs of each line with the first and the last line of its keys."""
    ends = candidates.groupBy("key").agg(F.array(F.min("line"), F.max("line")).alias("ends"))
    return _ordered(candidates.join(ends, "key").select("line", F.explode("ends").alias("line2")))


def _pairs_apart(candidates: DataFrame, joined: DataFrame) -> DataFrame:
    """All near pairs that ``joined`` (node, component) doesn't connect yet.

    Of two such lines at least one lies outside the largest component of their
    key, so the members of a large family are never paired with each other.
    """
    sized = joined.join(joined.groupBy("component").agg(F.count("*").alias("members")), "component")
    placed = candidates.join(sized, F.col("line.line") == F.col("node"), "left").select(
        "key", "line", F.coalesce("component", "line.line").alias("component"), F.coalesce("members", F.lit(1)).alias("members")
    )
    largest = placed.groupBy("key").agg(
        F.max(F.struct("members", "component"))["component"].alias("largest"), F.min("component").alias("low"), F.max("component").alias("high")
    )
    split = placed.join(largest.where("low < high").select("key", "largest"), "key")
    outside = split.where("component != largest").select("key", F.col("line").alias("line2"), F.col("component").alias("component2"))
    return _ordered(split.join(outside, "key").where(F.col("component") != F.col("component2")))


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs a, b whose texts have the edit similarity of a link."""
    right = texts.select(F.col("line").alias("b"), F.col("text").alias("text2"))
    both = pairs.join(texts.withColumnRenamed("line", "a"), "a").join(right, "b").select("a", "b", "text", "text2")
    # Long lines take long to compare: their pairs are dealt out, however few they are.
    tasks = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return both.repartition(tasks, "a", "b").mapInArrow(_verified, "a long, b long")


def dedup_lines(docs: DataFrame) -> DataFrame:
    """Remove every line that nearly equals an earlier one, in its own or another document.

    Lines are compared in lower case, without punctuation and with all digits
    alike.  Lines are linked when their edit similarity is 90 % or more; of each
    connected group the first by doc_id and line stays.  Near lines are found
    by MinHash over character n-grams, which can miss some whose changes are
    many and scattered.  Lines of under 20 bytes are only repeats when equal,
    digits included; lines without a letter or digit are left alone.

    Returns doc_id, text (the lines that stay), n_lines and n_removed.  Null
    texts stay null with no lines; rows of a repeated doc_id lose the same
    lines; other columns are ignored.  Intermediate tables go to the folder
    that spark.checkpoint.dir names.
    """
    spark, path = docs.sparkSession, session.new_work_dir(docs.sparkSession, "lines")
    source = docs.select(F.col("doc_id").cast("long"), "text")
    coded = source.select("doc_id", F.col("text").cast("binary"))

    def landed(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{path}/{name}")

    at = F.struct("doc_id", "line_no")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    coded_lines = coded.mapInArrow(_lines(tasks), f"task int, {PLACES}, keys binary, lines binary")
    found = landed(coded_lines.repartitionById(tasks, "task").mapInArrow(_compared, f"{PLACES}, key long"), "places")
    places = found.where("key is null").select("doc_id", "line_no", "line", "size", "low", "high")
    different = places.groupBy("line").agg(F.min(at).alias("first"), *(F.min(c).alias(c) for c in ("size", "low", "high")), F.count("*").alias("times"))
    distinct = landed(different, "distinct")
    described = distinct.select(F.struct("line", "size", "low", "high").alias("line"))
    shared = found.where("key is not null").select("key", F.col("line").alias("node"))
    candidates = landed(shared.join(described, F.col("node") == F.col("line.line")).select("key", "line"), "near")

    def links(pairs: DataFrame, name: str) -> DataFrame:
        # Texts are fetched only for lines of a pair, from where each first stands.
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct().join(distinct, "line").select("first.doc_id", "first.line_no", "line")
        texts = coded.mapInArrow(_line_texts, "doc_id long, line_no int, text binary").join(wanted, ["doc_id", "line_no"])
        return landed(_similar(pairs, landed(texts.select("line", "text").dropDuplicates(["line"]), f"{name}-texts")), name)

    # Most families hang together by two of their lines, which saves comparing all with all.
    pairs = landed(_pairs_with_ends(candidates), "pairs")
    joined = components(links(pairs, "links"))
    others = landed(_pairs_apart(candidates, joined).join(pairs, ["a", "b"], "left_anti"), "more-pairs")
    if not others.isEmpty():
        joined = components(joined.toDF("a", "b").unionByName(links(others, "more-links")))

    grouped = distinct.join(joined, distinct["line"] == joined["node"], "left").select("line", "first", "times", F.coalesce("component", "line").alias("component"))
    kept = grouped.groupBy("component").agg(F.min("first").alias("kept"), F.sum("times").alias("times")).where("times > 1")
    repeats = grouped.join(kept.drop("times"), "component").select("line", "kept")
    removed = places.join(repeats, "line").where(at != F.col("kept")).groupBy("doc_id").agg(F.collect_set("line_no").alias("removed"))

    split = F.split("text", "\n", -1)
    stays = F.filter(split, lambda _, k: ~F.array_contains(F.coalesce("removed", F.array().cast("array<int>")), k))
    return source.join(removed, "doc_id", "left").select(
        "doc_id", F.when(F.col("text").isNotNull(), F.array_join(stays, "\n")).alias("text"),
        F.coalesce(F.size(split), F.lit(0)).alias("n_lines"), F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"),
    )
