"""Personal identifiers in documents: fixed formats first, then contexts learned from them.

Everything here is a column expression or a join; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessitura.session import materialize

#: Distinct identifiers that a context must have been seen with before it is trusted.
MIN_SUPPORT = 20
#: Share of them that must be known identifiers of one kind.
MIN_CONFIDENCE = 0.9
#: Different word pairs before known identifiers that a context of a single word must have been seen with;
#: otherwise it says no more than the word pair does.
MIN_VARIETY = 5
#: Passes in which contexts and identifiers rate each other.
PASSES = 3
#: Characters on each side of an identifier from which its contexts are taken.  Longer words count by
#: their part in there.
CONTEXT_CHARS = 60
#: Matches of one text that are gone through at a time: appending to a list copies it.
BLOCK = 256

#: Stands at both ends of a match while a text is cut up; its own occurrences are swapped for OTHER.
MARK, OTHER = "\ue000", "\ue001"
SPAN = "struct<kind: string, start: int, end: int, value: string, before: string, after: string>"


def _digits(value: Column) -> Column:
    return F.translate(value, " ().+-", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit fits: every second digit from the right counts double."""

    def add(total: Column, i: Column) -> Column:
        digit = digits.substr(F.length(digits) - i, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(i % 2 == 0, digit).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _is_card(value: Column) -> Column:
    digits = _digits(value)
    return F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False)


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255)


#: Kind, characters without which a text can't match, pattern, and check of a match.  Matches begin
#: where a run of characters begins (or the last match ended), which keeps long runs cheap.
KINDS: list[tuple[str, str | None, str, Callable[[Column], Column]]] = [
    (
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda v: F.lit(True),
    ),
    ("ip", None, r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}", _is_ip),
    ("card", None, r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    ("phone", "+", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: F.length(_digits(v)).between(8, 15)),
]
#: Runs of identifier characters that hold a digit or an @ sign, with what is joined to them by other marks.
SLOT = (
    rf"(?<![A-Za-z0-9@._%+\-{OTHER}])[A-Za-z._%+-]*+[0-9@]"
    r"""(?:[\x21-\x7E&&[^,;|<>"]]*[A-Za-z0-9])?"""
)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _blocks(items: Column, step: int, use: Callable[[Column], Column]) -> Column:
    """``use(i)`` for each block of ``step`` items, by number."""
    return F.transform(F.sequence(F.lit(0), F.floor(F.greatest(F.size(items) - 1, F.lit(0)) / step).cast("int")), use)


def _matches(text: Column, pattern: str) -> Column:
    """``text`` in pieces: what lies between matches of ``pattern`` at even places, the matches at odd ones."""
    return F.split(F.regexp_replace(text, pattern, f"{MARK}$0{MARK}"), MARK)


def _block_spans(pieces: Column, start: Column, kind: str | None, valid: Callable[[Column], Column]) -> Column:
    """Valid matches among ``pieces``, the first of which begins at ``start``."""
    empty = F.struct(
        start.alias("at"), F.lit(None).cast("string").alias("value"), F.lit(True).alias("is_text"),
        F.lit("").alias("before"), F.array().cast(f"array<{SPAN}>").alias("found"),
    )

    # Texts and matches take turns; a match is judged with the text after it.
    def step(state: Column, part: Column) -> Column:
        value, is_text = state["value"], state["is_text"]
        before = F.lower(F.regexp_extract(F.right(state["before"], F.lit(CONTEXT_CHARS)), r"(\S+\s+\S+|\S+)\s*$", 1))
        after = F.lower(F.regexp_extract(F.left(part, F.lit(CONTEXT_CHARS)), r"^\s*(\S+)", 1))
        span = F.struct(
            F.lit(kind).cast("string").alias("kind"), (state["at"] - F.length(value)).alias("start"),
            state["at"].alias("end"), value.alias("value"), before.alias("before"), after.alias("after"),
        )
        is_found = is_text & value.isNotNull() & valid(value)
        return F.struct(
            (state["at"] + F.length(part)).alias("at"),
            F.when(~is_text, part).alias("value"),
            (~is_text).alias("is_text"),
            F.when(is_text, part).otherwise(state["before"]).alias("before"),
            F.when(is_found, F.concat(state["found"], F.array(span))).otherwise(state["found"]).alias("found"),
        )

    return F.aggregate(pieces, empty, step, lambda state: state["found"])


def _spans(text: Column, kind: str | None, needs: str | None, pattern: str, valid: Callable[[Column], Column]) -> Column:
    """Valid matches of ``pattern`` in order, as SPAN structs with code-point offsets.

    Block lengths are added up first, so that each block finds its offsets by itself and the
    time grows with the length of the text.
    """
    step = 2 * BLOCK

    def spans(pieces: Column) -> Column:
        lengths = _blocks(pieces, step, lambda i: F.length(F.array_join(F.slice(pieces, i * step + 1, F.lit(step)), "")))
        none = F.array(F.lit(0))
        starts = F.aggregate(lengths, none, lambda all_, n: F.concat(all_, F.array(F.element_at(all_, -1) + n)))
        # The text after its last match belongs to a block too.
        return _let(
            starts,
            lambda at: F.flatten(
                _blocks(pieces, step, lambda i: _block_spans(F.slice(pieces, i * step + 1, F.lit(step + 1)), F.get(at, i), kind, valid))
            ),
        )

    found = _let(_matches(text, pattern), spans)
    return F.when(F.contains(text, F.lit(needs)), found).otherwise(F.array().cast(f"array<{SPAN}>")) if needs else found


def _readable(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), MARK, OTHER)


def fixed_format_spans(text: Column) -> Column:
    """Emails, IP addresses, card numbers and phone numbers in ``text``, by kind and position."""
    return F.concat(*(_spans(_readable(text), *kind) for kind in KINDS))


def _blank_out(name: str, pattern: str, valid: Callable[[Column], Column], known: Column) -> Callable[[Column], Column]:
    """Puts OTHER in place of every character of one kind's matches, if ``known`` has any."""

    def blank(piece: Column, i: Column) -> Column:
        return F.when((i % 2 == 1) & valid(piece), F.repeat(F.lit(OTHER), F.length(piece))).otherwise(piece)

    def use(text: Column) -> Column:
        blanked = F.array_join(F.transform(_matches(text, pattern), blank), "")
        return F.when(F.exists(known, lambda span: span["kind"] == name), blanked).otherwise(text)

    return use


def _other_slots(text: Column, known: Column) -> Column:
    """Identifier-like character runs outside the ``known`` spans, which are blanked out first."""
    text = _readable(text)
    for kind, _, pattern, valid in KINDS:
        text = _let(text, _blank_out(kind, pattern, valid, known))
    return _spans(text, None, None, SLOT, lambda v: F.length(v) >= 4)


def _contexts() -> Column:
    """Contexts of a span: the two words before it, the word before it, and the word after it.

    MARK stands for the span, and a blank at the start for any word.
    """
    before, after = F.col("before"), F.col("after")
    return F.array_compact(
        F.array(
            F.when(before != "", F.concat(before, F.lit(MARK))),
            F.when(before != "", F.concat(F.lit(" "), F.regexp_extract(before, r"\S+$", 0), F.lit(MARK))),
            F.when(after != "", F.concat(F.lit(MARK), after)),
        )
    )


def learn_contexts(spans: DataFrame) -> DataFrame:
    """Trusted ``(context, kind, confidence)`` learned from ``spans`` with ``kind``, ``value``, ``before``, ``after``.

    Known identifiers (those with a kind) score 1.  A context scores the mean of the distinct
    identifiers seen in it, and an unknown identifier the mean of its contexts, in turn.
    A context is trusted for its best kind at ``MIN_CONFIDENCE`` from ``MIN_SUPPORT``
    identifiers on, and a single word only if ``MIN_VARIETY`` word pairs stand before them.
    """
    # One row for each context and identifier, however often they meet.
    edges = materialize(
        spans.select(F.explode(_contexts()).alias("context"), "value", "kind", "before")
        .groupBy("context", "value")
        .agg(F.min("kind").alias("known"), F.min("before").alias("before"))
    )
    support = edges.groupBy("context").agg(F.count("*").alias("n")).filter(F.col("n") >= MIN_SUPPORT)
    edges = materialize(edges.join(support, "context"))
    scores = edges.filter("known is not null").select("value", F.col("known").alias("kind")).distinct()
    seeds = scores = scores.withColumn("score", F.lit(1.0))
    for i in range(PASSES):
        contexts = materialize(
            edges.join(scores, "value")
            .groupBy("context", "kind")
            .agg((F.sum("score") / F.first("n")).alias("confidence"))
        )
        if i < PASSES - 1:
            learned = (
                edges.filter("known is null")
                .join(contexts, "context")
                .groupBy("value", "kind")
                .agg(F.avg("confidence").alias("score"))
            )
            scores = seeds.union(learned.join(seeds.select("value"), "value", "left_anti"))
    best = contexts.groupBy("context").agg(F.max(F.struct("confidence", "kind")).alias("best"))
    trusted = materialize(best.filter(F.col("best.confidence") >= MIN_CONFIDENCE).select("context", "best.*"))
    varied = (
        edges.filter("known is not null")
        .join(trusted.select("context"), "context")
        .select("context", "before")
        .distinct()
        .groupBy("context")
        .agg(F.count("*").alias("pairs"))
    )
    is_pair = ~F.col("context").startswith(" ") & ~F.col("context").startswith(MARK)
    return trusted.join(varied, "context").filter(is_pair | (F.col("pairs") >= MIN_VARIETY)).drop("pairs")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, text_key, base, learned)``: spans of fixed formats, and spans that contexts add.

    One row for each row of ``docs``.  ``text_key`` is a hash of the text, so that rows which
    share an id but not the text keep their own spans.  Null and empty texts have no spans.
    Added spans have the kind of the identifiers their context was learned from, and lie
    outside spans of fixed formats.
    """
    text = F.col(text_col)
    found = materialize(
        docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
        .withColumn("base", fixed_format_spans(F.col("text")))
        .withColumn("slots", _other_slots(F.col("text"), F.col("base")))
        .drop("text")
    )
    spans = found.select("id", "text_key", F.explode(F.concat("base", "slots")).alias("s")).select("id", "text_key", "s.*")
    contexts = learn_contexts(spans)
    learned = (
        spans.filter("kind is null")
        .drop("kind")
        .withColumn("context", F.explode(_contexts()))
        .join(contexts, "context")
        .groupBy(F.col("id").alias("_id"), F.col("text_key").alias("_key"), "start", "end", "value", "before", "after")
        .agg(F.max(F.struct("confidence", "kind"))["kind"].alias("kind"))
        .groupBy("_id", "_key")
        .agg(F.array_sort(F.collect_set(F.struct("kind", "start", "end", "value", "before", "after"))).alias("learned"))
    )
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
    return found.join(learned, same, "left").select(
        F.col("id").alias(id_col),
        "text_key",
        "base",
        F.coalesce("learned", F.array().cast(f"array<{SPAN}>")).alias("learned"),
    )


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind, as in ``<EMAIL>``; overlapping spans become one.

    A block of spans works on its own stretch of the text, up to the furthest end so far.
    """

    def redacted(ordered: Column) -> Column:
        ends = _blocks(ordered, BLOCK, lambda i: F.array_max(F.transform(F.slice(ordered, i * BLOCK + 1, F.lit(BLOCK)), lambda s: s["end"])))
        reach = F.aggregate(
            ends, F.array(F.lit(0)), lambda all_, end: F.concat(all_, F.array(F.greatest(F.element_at(all_, -1), end)))
        )
        return _let(reach, lambda at: F.array_join(F.flatten(_blocks(ordered, BLOCK, lambda i: stretch(ordered, at, i))), ""))

    def stretch(ordered: Column, reach: Column, i: Column) -> Column:
        start, end = F.get(reach, i), F.get(reach, i + 1)
        last = i + 2 == F.size(reach)
        own = text.substr(start + 1, F.when(last, F.length(text)).otherwise(end - start))
        return _let(own, lambda part: pieces(F.slice(ordered, i * BLOCK + 1, F.lit(BLOCK)), part, start))

    def pieces(block: Column, part: Column, start: Column) -> Column:
        def step(state: Column, span: Column) -> Column:
            at = state["at"]
            label = F.concat(part.substr(at - start + 1, span["start"] - at), F.lit("<"), F.upper(span["kind"]), F.lit(">"))
            return F.struct(
                F.greatest(at, span["end"]).alias("at"),
                F.when((span["start"] >= at) & (span["end"] > at), F.concat(state["out"], F.array(label))).otherwise(state["out"]).alias("out"),
            )

        begin = F.struct(start.alias("at"), F.array().cast("array<string>").alias("out"))
        return F.aggregate(
            block, begin, step, lambda s: F.concat(s["out"], F.array(part.substr(s["at"] - start + 1, F.length(part))))
        )

    by_start = F.array_sort(spans, lambda a, b: a["start"] - b["start"])
    return F.when(F.size(spans) > 0, _let(by_start, redacted)).otherwise(text)


def redact_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every found identifier replaced by its kind; other columns and rows stay."""
    found = find_personal_data(docs, id_col, text_col)
    spans = (
        found.select(F.col(id_col).alias("id"), "text_key", F.concat("base", "learned").alias("spans"))
        .filter(F.size("spans") > 0)
        .dropDuplicates(["id", "text_key"])
    )
    # Documents travel as one column, so that their names can't clash with those of the spans.
    whole = docs.select(F.struct(*docs.columns).alias("doc"))
    same = F.col(f"doc.{id_col}").eqNullSafe(F.col("id")) & (F.xxhash64(f"doc.{text_col}") == F.col("text_key"))
    joined = whole.join(spans, same, "left").withColumn("spans", F.coalesce("spans", F.array().cast(f"array<{SPAN}>")))
    clean = redact(F.col(f"doc.{text_col}"), F.col("spans"))
    return joined.select(*((clean if c == text_col else F.col("doc")[c]).alias(c) for c in docs.columns))
