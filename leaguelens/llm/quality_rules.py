"""Quality rules: counts over words and lines, and bands of compression ratios.

Text that repeats itself compresses far better than prose, and random characters
far worse.  Whole documents and fixed chunks are compressed with zstandard.  How far
a script's characters compress by themselves says nothing about repetition, so a
text's repetition is its compressed size against the size it would have if each
character were coded alone, by its frequency.  Limits depend on the length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import log2
from string import punctuation

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelens.llm.common import text_of

SYMBOLS = "#*$%&|<>"
CHUNK = 4096
# Characters up to which a limit holds, and the highest repetition: that of text labelled good,
# and a twentieth more. Good text joined to over 32 KB needs the room of the last.
PROSE = [
    (400, 0.92),
    (700, 0.96),
    (1_000, 0.99),
    (2_000, 1.1),
    (4_096, 1.16),
    (8_192, 1.22),
    (32_768, 1.32),
    (float("inf"), 1.6),
]
# Source code repeats names and indentation. It is told by its share of ASCII punctuation:
# prose has up to 0.04, noise of symbols 0.3.
CODE = [(400, 1.7), (1_000, 2.7), (float("inf"), 3.4)]
CODE_PUNCTUATION = (0.05, 0.2)
# Bytes up to which a limit holds, and the lowest ratio of text to compressed size. They lie between
# good text and random characters in base64 (at most 1.33), which can't be told apart up to 200
# bytes. Scripts whose characters take several bytes have other ratios and aren't used to write random bytes.
RANDOM = [(200, 0.0), (400, 1.18), (700, 1.3), (1_000, 1.4), (float("inf"), 1.5)]
ONE_BYTE = 1.3
BAD_CHUNKS = 0.5

_SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, ratio double, repetition double, bad_chunks double"
)


def repeated_words(words: list, size: int = 5) -> int:
    """How many words lie in a window of ``size`` words that occurs twice or more."""
    windows = list(zip(*(words[i:] for i in range(size))))
    if len(set(windows)) == len(windows):
        return 0
    seen, covered, end = Counter(windows), 0, 0
    for i, w in enumerate(windows):
        if seen[w] > 1:
            covered += i + size - max(i, end)
            end = i + size
    return covered


def duplicate_lines(body: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in body.split(b"\n") if x.strip()]
    return len(lines) - len(set(lines))


def limit(limits: list[tuple[float, float]], size: int) -> float:
    """The limit for a length."""
    return next(value for most, value in limits if size <= most)


def compression(text: str, counts: Counter, packer: zstandard.ZstdCompressor) -> tuple[float, float, bool]:
    """Compression ratio and repetition of a text with these character counts, and whether both are within their limits."""
    if not text:
        return 1.0, 0.0, True
    body = text.encode()
    packed = len(packer.compress(body))
    alone = sum(n * log2(len(text) / n) for n in counts.values()) / 8
    low, high = CODE_PUNCTUATION
    kind = CODE if low <= sum(counts[c] for c in punctuation) / len(text) <= high else PROSE
    ratio, repetition = len(body) / packed, alone / packed
    random = len(body) <= ONE_BYTE * len(text) and ratio < limit(RANDOM, len(body))
    return ratio, repetition, not random and repetition <= limit(kind, len(text))


def measure(text: str, packer: zstandard.ZstdCompressor) -> tuple:
    """The columns after ``doc_id``."""
    body = text.encode()
    words = body.split()  # bytes split at exactly the six ASCII white space characters
    repeat = repeated_words(words)
    failed = len(words) < 10 or 100 * repeat > 20 * len(words)
    chunks = [text[i : i + CHUNK] for i in range(0, len(text), CHUNK)]
    counts = [Counter(c) for c in chunks]
    full = [compression(c, n, packer)[2] for c, n in zip(chunks, counts) if len(c) == CHUNK]
    bad = full.count(False) / len(full) if full else 0.0
    total = Counter()
    for n in counts:
        total.update(n)
    ratio, repetition, within = compression(text, total, packer)
    return (
        len(words),
        len(text) - sum(map(text.count, " \t\n\v\f\r")),
        sum(map(text.count, SYMBOLS)),
        duplicate_lines(body),
        repeat,
        failed,
        not failed and within and bad <= BAD_CHUNKS,
        ratio,
        repetition,
        bad,
    )


def quality_rules(docs: DataFrame) -> DataFrame:
    """Per document, rule counts and whether it is kept.

    Words are runs of anything but ASCII white space.  Documents of under ten words, NULL and empty
    texts among them, and documents with over a fifth of their words in repeated five-word windows fail.  The others
    are kept if they compress as text of their length does, and at least half of their full chunks too.  Repeated rows each get their row.

    Columns: ``doc_id``, ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``kept``, ``ratio``, ``repetition`` and ``bad_chunks`` (share of chunks outside their limits).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            rows = [measure(t.as_py(), packer) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows))], names)

    names = [x.split()[0] for x in _SCHEMA.split(", ")]
    return docs.select(F.col("doc_id").cast("long"), text_of().alias("text")).mapInArrow(run, _SCHEMA)
