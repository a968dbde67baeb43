"""Line deduplication with content-defined chunks.

A rolling hash over the line hashes, two lines wide, chooses where chunks start: of every
two neighbouring places, the one with the smaller hash. Each chunk has two lines, and
chunks may overlap by one. Where a chunk starts depends on the lines around it only, so a
repeated run of three lines or more holds the same chunk wherever it stands. Of a chunk
that occurs more than once, the first occurrence stays and the others are removed, after
their bytes have been compared, together with the line on either side that is repeated
too. Nothing in a repeated run then lies outside a chunk or beside one.
"""

from __future__ import annotations

import zlib
from hashlib import md5

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructType

from wellspring.llm.frames import append_columns, quoted, row_key, written

_CHUNK = StructType().add("at", IntegerType()).add("chunk", StringType()).add("before", BinaryType()).add("after", BinaryType())
_ARROW_CHUNK = pa.struct([("at", pa.int32()), ("chunk", pa.string()), ("before", pa.binary()), ("after", pa.binary())])


def split_lines(text: str | None) -> list[str]:
    """The text's lines, each with its line feed and the blank lines after it."""
    lines: list[str] = []
    for line in (text or "").split("\n"):
        if lines and not line.strip():
            lines[-1] += line + "\n"
        else:
            lines.append(line + "\n")
    lines[-1] = lines[-1][:-1]
    return lines


def chunk_starts(lines: list[str]) -> list[int]:
    """Where chunks start; of any two neighbouring places, at least one is chosen."""
    hashes = [zlib.crc32(line.encode()) for line in lines]
    rolling = [(a * 0x9E3779B97F4A7C15 + b * 0xC2B2AE3D27D4EB4F) % 2**64 >> 16 for a, b in zip(hashes, hashes[1:])]
    if len(rolling) < 2:
        return [0] * len(rolling)
    return sorted({i if rolling[i] < rolling[i + 1] else i + 1 for i in range(len(rolling) - 1)})


def _neighbour(lines: list[str], at: int) -> bytes | None:
    return md5(lines[at].encode()).digest() if 0 <= at < len(lines) else None


def _chunks(text: str | None) -> list[tuple]:
    lines = [line.strip() for line in split_lines(text)]
    return [(at, f"{lines[at]}\n{lines[at + 1]}", _neighbour(lines, at - 1), _neighbour(lines, at + 2)) for at in chunk_starts(lines) if lines[at]]


def _without(lines: list[str], repeated: list[dict]) -> list[str]:
    """The lines that no repeated chunk covers or extends to."""
    plain, gone = [line.strip() for line in lines], set()
    for found in repeated:
        at = found["at"]
        if f"{plain[at]}\n{plain[at + 1]}" == found["chunk"]:
            gone |= {at, at + 1}
            gone |= {i for i, side in ((at - 1, "before"), (at + 2, "after")) if found[side] and _neighbour(plain, i) == found[side]}
    return [line for i, line in enumerate(lines) if i not in gone]


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """The documents without the runs of lines that stand elsewhere before.

    Returns all columns with ``text`` replaced by what is left, and with ``n_lines`` and
    ``n_removed_lines`` (columns of those names are replaced). "Before" is by ``doc_id``
    and place in the document; a null id comes first. The first occurrence of every line
    stays, and so do lines that are repeated singly. About half of the repeated runs of
    just two lines are found, and all longer ones. A run's outermost line can stay where the
    chunk beside it first stands next to another line.

    White space at a line's ends makes no difference, and blank lines belong to the line
    before. A null text stays null and an empty one empty; both count as one line. Rows
    that repeat an id and text count as one. No documents give no rows.
    """

    def prepare():
        return lambda batch: [pa.array([_chunks(text.as_py()) for text in batch.column("text")], pa.list_(_ARROW_CHUNK))]

    keyed = docs.select("doc_id", row_key().alias("row_key"), "text")
    chunked = append_columns(keyed, StructType().add("chunks", ArrayType(_CHUNK)), prepare).select("doc_id", "row_key", F.inline("chunks"))
    pieces = chunked.select(F.xxhash64("chunk").alias("hash"), F.struct("doc_id", "row_key", "at").alias("place"), "chunk", "before", "after")
    # Grouping by the chunk itself compares the bytes of all that share its hash.
    first = F.min(F.struct("place", "before", "after")).alias("first")
    repeated = written(pieces.groupBy("hash", "chunk").agg(first, F.max("place").alias("last")).where("first.place <> last").select("hash", "chunk", "first"))
    later = pieces.select("hash", "place").join(repeated, "hash").where("place <> first.place")
    found = later.groupBy("place.row_key").agg(F.collect_set(F.struct("place.at", "chunk", "first.before", "first.after")).alias("repeated"))

    def prepare_rest():
        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            texts, sizes, gone = [], [], []
            for text, chunks in zip(batch.column("text"), batch.column("repeated")):
                lines = split_lines(text.as_py())
                kept = _without(lines, chunks.as_py() or [])
                texts.append("".join(kept) if text.is_valid else None)
                sizes.append(len(lines))
                gone.append(len(lines) - len(kept))
            return [pa.array(texts, pa.string()), pa.array(sizes, pa.int64()), pa.array(gone, pa.int64())]

        return compute

    added = ["n_lines", "n_removed_lines"]
    # One struct holds the other columns, whatever their names.
    own = docs.select(F.struct(*(quoted(c) for c in docs.columns if c != "text")).alias("own"), row_key().alias("row_key"), "text")
    fields = StructType().add("kept_text", StringType()).add(added[0], LongType()).add(added[1], LongType())
    out = append_columns(own.join(found, "row_key", "left"), fields, prepare_rest)
    kept = [F.col("kept_text").alias("text") if c == "text" else F.col("own")[c].alias(c) for c in docs.columns if c.lower() not in added]
    return out.select(*kept, *added)
