"""Secret scan: known credential forms, and strings whose characters look random.

Everything is a column expression.  A pattern's matches and the text between
them give the positions; a fold over a candidate string slides a window along
it, updates the character counts and the entropy for the one character that
enters and the one that leaves, and keeps the highest entropy it saw.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaguelens.llm.common import text_of

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
KINDS = ["assign", "access", "hex", "entropy"]

WINDOW = 20
# Character classes, tried in this order: what the whole candidate must look like, and
# the entropy in bits that its most random window must reach. A window of 20 random
# characters has about 3.4 bits (hexadecimal), 3.8 (lower or upper case with digits)
# and 4.0 (both cases).
CLASSES = [
    (r"^(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f]+$", 3.0),
    (r"^(?=.*[0-9].*[0-9])(?=.*[A-Za-z])([0-9a-z+/_=-]+|[0-9A-Z+/_=-]+)$", 3.6),
    (r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])", 3.75),
]
# Strings that are long and varied but no secrets: words, numbers and paths joined by
# separators, universally unique ids, and placeholders.
ALLOWED = (
    r"^[/_=+-]*([A-Z]?[a-z]+|[A-Z]+|[0-9]+)([/_=+-]+([A-Z]?[a-z]+[0-9]{0,4}|[A-Z]+[0-9]{0,4}|[0-9]+))*+[/_=+-]*$"
    r"|^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$"
    r"|(?i)example|placeholder|your[_-]?(key|token|secret)|x{6}|0123456789|abcdefgh"
)

_SPAN = "array<struct<start:int,kind:int,end:int>>"


def _bits(n: Column) -> Column:
    return F.when(n > 1, n * F.log2(n)).otherwise(F.lit(0.0))


def window_entropy(text: Column, width: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits, of any ``width`` neighbouring characters.

    With c(x) the count of character x in a full window, the entropy is
    log2(width) - sum(c log2 c) / width.  The sum changes only by the entering and
    the leaving character.  A text shorter than ``width`` is one window.
    """
    chars = F.filter(F.split(text, ""), lambda c: c != "")

    def scan(s: Column) -> Column:
        codes, n_codes, size = s["codes"], s["n_codes"], F.least(F.size(s["codes"]), F.lit(width))

        def step(state: Column, i: Column) -> Column:
            new = F.element_at(codes, i)
            old = F.when(i > size, F.element_at(codes, F.greatest(i - size, F.lit(1)))).otherwise(F.lit(0))
            c_new, c_old = F.element_at(state["counts"], new), F.element_at(state["counts"], F.greatest(old, F.lit(1)))
            same = old == new
            total = (
                F.when(same, state["total"])
                .when(old > 0, state["total"] + _bits(c_new + 1) - _bits(c_new) + _bits(c_old - 1) - _bits(c_old))
                .otherwise(state["total"] + _bits(c_new + 1) - _bits(c_new))
            )
            counts = F.when(same, state["counts"]).otherwise(
                F.transform(state["counts"], lambda c, k: c + (k + 1 == new).cast("int") - (k + 1 == old).cast("int"))
            )
            least = F.when(i >= size, F.least(state["least"], total)).otherwise(state["least"])
            return F.struct(counts.alias("counts"), total.alias("total"), least.alias("least"))

        start = F.struct(
            F.array_repeat(F.lit(0), n_codes).alias("counts"), F.lit(0.0).alias("total"), F.lit(float("inf")).alias("least")
        )
        return F.aggregate(
            F.sequence(F.lit(1), F.size(codes)), start, step, lambda end: F.log2(size.cast("double")) - end["least"] / size
        )

    # Each transform over a one-element array binds a value once, so a long candidate isn't searched anew for every character.
    split = F.transform(F.array(chars), lambda cs: F.struct(cs.alias("chars"), F.array_distinct(cs).alias("kinds")))
    prepared = F.transform(
        split,
        lambda s: F.struct(
            F.transform(s["chars"], lambda c: F.array_position(s["kinds"], c).cast("int")).alias("codes"),
            F.size(s["kinds"]).alias("n_codes"),
        ),
    )
    return F.when(F.length(text) > 0, F.element_at(F.transform(prepared, scan), 1)).otherwise(F.lit(0.0))


def looks_random(candidate: Column) -> Column:
    """Whether a candidate string is as random as a key of its character class, and not allowed."""
    least = F.lit(None).cast("double")
    for pattern, bits in reversed(CLASSES):
        least = F.when(candidate.rlike(pattern), F.lit(bits)).otherwise(least)
    return F.when(least.isNull() | candidate.rlike(ALLOWED), F.lit(False)).otherwise(window_entropy(candidate) >= least)


def _once(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _blocks(items: Column) -> Column:
    """An array cut into as many blocks as a block has items, so that neither is long; at least one block."""
    width = F.greatest(F.ceil(F.sqrt(F.size(items))), F.lit(1)).cast("int")
    starts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), width)
    return F.transform(starts, lambda i: F.slice(items, i, width))


def _spans(text: Column, pattern: str, kind: int, holds) -> Column:
    """Spans (start, kind, end) of the matches of ``pattern`` for which ``holds`` is true, in code points.

    Appending copies an array, so spans are gathered by block, from the block's start, and the blocks then put in their places.
    """

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.length(piece["hit"])
        span = F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(holds(piece["hit"]), F.concat(state["out"], span)).otherwise(state["out"]).alias("out"))

    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.arrays_zip(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(hits)).alias("gap"), hits.alias("hit"))
    none = F.array().cast(_SPAN)

    def place(state: Column, block: Column) -> Column:
        at = state["at"]
        moved = F.transform(
            block["out"], lambda s: F.struct((at + s["start"]).alias("start"), s["kind"].alias("kind"), (at + s["end"]).alias("end"))
        )
        return F.struct((at + block["at"]).alias("at"), F.concat(state["out"], F.array(moved)).alias("out"))

    start = F.struct(F.lit(0).alias("at"), none.alias("out"))
    blocks = F.transform(_once(pieces, _blocks), lambda b: F.aggregate(b, start, step))
    outer = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("out"))
    return F.when(text.rlike(pattern), F.aggregate(blocks, outer, place, lambda s: F.flatten(s["out"]))).otherwise(none)


def _not_covered(spans: Column, base: Column) -> Column:
    """The ``spans`` that ``base``, sorted by start, doesn't cover without a gap; only blocks of ``base`` near a span are walked."""
    blocks = F.transform(
        _blocks(base),
        lambda b: F.struct(
            b.alias("spans"), F.array_min(b)["start"].alias("first"), F.array_max(F.transform(b, lambda s: s["end"])).alias("last")
        ),
    )

    def reach(s: Column, blocks: Column) -> Column:
        near = F.filter(blocks, lambda b: (b["first"] < s["end"]) & (b["last"] > s["start"]))
        walked = F.flatten(F.transform(near, lambda b: b["spans"]))
        return F.aggregate(walked, s["start"], lambda at, b: F.when(b["start"] <= at, F.greatest(at, b["end"])).otherwise(at))

    return _once(blocks, lambda bs: F.filter(spans, lambda s: reach(s, bs) < s["end"]))


def _with_spans(docs: DataFrame, *carried: Column) -> DataFrame:
    """``carried`` columns plus ``body`` (the text), ``base`` and ``spans``, sorted arrays of spans."""
    body = F.col("body")
    found = docs.select(*carried, text_of().alias("body")).select(
        "*",
        _spans(body, ASSIGN, 1, lambda hit: F.length(F.regexp_extract(hit, ASSIGN, 2)) >= 6).alias("_assign"),
        _spans(body, ACCESS, 2, lambda hit: F.lit(True)).alias("_access"),
        _spans(body, HEX, 3, lambda hit: F.lit(True)).alias("_hex"),
        _spans(body, CANDIDATE, 4, looks_random).alias("_random"),
    )
    names = [c for c in found.columns if not c.startswith("_")]
    based = found.select(*names, "_random", F.array_sort(F.concat("_assign", "_access", "_hex")).alias("base"))
    more = _not_covered(F.col("_random"), F.col("base"))
    return based.select(*names, "base", F.array_sort(F.concat("base", more)).alias("spans"))


def _joined(spans: str) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"]), s["start"], s["end"])), ",")


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Per document, the secrets in its text.

    ``assign`` is a value of six or more characters given to a name such as
    ``password``, ``access`` an access key id, ``hex`` a run of 24 or more hexadecimal
    digits, and ``entropy`` any string of 20 or more characters that looks random
    and isn't wholly covered by these.  Positions count code points from 0; ends are
    exclusive.  NULL and empty texts have none.  Repeated rows each get their row.

    Columns: ``doc_id``, ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256`` (of the
    first three kinds' spans, written kind:start:end and joined by commas) and ``spans``
    (all of them, written likewise).
    """
    found = _with_spans(docs, F.col("doc_id"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        count(1).alias("n_assign"),
        count(2).alias("n_access"),
        count(3).alias("n_hex"),
        F.sha2(_joined("base"), 256).alias("base_sha256"),
        _joined("spans").alias("spans"),
    )


def redact_secrets(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``.

    No row is dropped, and texts without a secret, NULL included, stay as they are.  Overlapping
    spans give one mark.  ``n_chars``, where there is such a column, follows the new text.
    """
    found = _with_spans(docs, F.struct("*").alias("row"))

    def step(state: Column, s: Column) -> Column:
        gap = F.substring(F.col("body"), state["at"] + 1, s["start"] - state["at"])
        out = F.when(s["start"] >= state["at"], F.concat(state["out"], gap, F.lit(mark))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), out.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda s: F.concat(s["out"], F.substring(F.col("body"), s["at"] + 1, F.length("body")))
    text = F.when(F.size("spans") > 0, F.aggregate("spans", start, step, rest)).otherwise(F.col("row.text"))
    changed = found.select("row", text.alias("clean"), (F.size("spans") > 0).alias("hit"))
    new = {"text": F.col("clean")}
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        new["n_chars"] = F.when(F.col("hit"), F.length("clean").cast(kind)).otherwise(F.col("row.n_chars"))
    return changed.select(*[new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])
