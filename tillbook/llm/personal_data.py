"""Personal data by fixed forms and by contexts learned from them.

E-mail addresses, IP addresses, card numbers and phone numbers of a known form are
found first.  They are the seeds of a bootstrap: the word before an identifier is a lexical
pattern, and patterns and identifiers make a graph.  A pattern is trusted as
far as the identifiers that it introduces are; an identifier of unknown form as far as
its patterns are.  After a few rounds the trusted patterns give further identifiers,
such as phone numbers without a country code or addresses written with "at" and "dot".  All steps are column expressions,
joins and aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.session import ensure_checkpoint_dir

KINDS = ("email", "ip", "card", "phone")
# The forms of the four kinds.  Possessive quantifiers and the checks of the character before
# keep the matches as they are and the time linear in the text.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What an identifier of unknown form may look like, by family: e-mail addresses with the signs spelt out, IP addresses of version 6 or
# with brackets around their dots, and groups of 7 digits or more, which may be a card or a phone.
_AT, _DOT = r"(?:\x20?[\[(]at[\])]\x20?|\x20at\x20)", r"(?:\x20?[\[(]dot[\])]\x20?|\x20dot\x20)"
CANDIDATES = [
    rf"(?i)(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++{_AT}[A-Za-z0-9-]++(?:{_DOT}[A-Za-z0-9-]++)++",
    r"(?<![0-9A-Za-z:.])(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){3,7}|(?=[0-9.]{1,12}\[)[0-9]{1,3}(?:\[?\.\]?[0-9]{1,3}){3})(?![0-9A-Za-z:.])",
    r"(?<![0-9A-Za-z.+])\(?[0-9](?:[().\x20-]{0,2}[0-9]){6,18}+(?![0-9A-Za-z@])",
]
# The family of each kind.
FAMILIES = (0, 1, 2, 2)
# A private-use character, and what stands for it where a text has it itself.
MARK, MARK_IN_TEXT = "\ue000", "\ue001"
CONTEXT_CHARS = 40
SPAN = "struct<start:int,stop:int,value:string,word:string>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d - F.when(d > 9, 9).otherwise(0)) % 10 == 0


VALID = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("bigint") <= 255, F.lit(False))),
    "card": lambda value: F.when(F.length(_digits(value)).between(14, 19), _passes_luhn(_digits(value))).otherwise(False),
    "phone": lambda value: F.length(_digits(value)).between(10, 15),
}


def spans_of(text: Column, form: str) -> Column:
    """All matches of ``form``, left to right, with their place in code points and the word before each.

    Matches are marked in the text, which is then split at the marks: every second part is a
    match, and the lengths of the parts before it are its place.
    """
    parts = F.split(F.regexp_replace(F.translate(text, MARK, MARK_IN_TEXT), form, f"{MARK}$0{MARK}"), MARK)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("before"), F.lit(False).alias("match"),
                     F.array().cast(f"array<{SPAN}>").alias("spans"))

    def step(so_far: Column, part: Column) -> Column:
        end = so_far["at"] + F.length(part)
        word = F.lower(F.regexp_extract(so_far["before"], r"([\p{L}_]+)[^\p{L}]*$", 1))
        span = F.struct(so_far["at"].alias("start"), end.alias("stop"), part.alias("value"), word.alias("word"))
        return F.struct(end.alias("at"), F.right(part, F.lit(CONTEXT_CHARS)).alias("before"), (~so_far["match"]).alias("match"),
                        F.when(so_far["match"], F.concat(so_far["spans"], F.array(span))).otherwise(so_far["spans"]).alias("spans"))

    return F.when(F.size(parts) > 1, F.aggregate(parts, start, step, lambda end: end["spans"])).otherwise(F.array().cast(f"array<{SPAN}>"))


def known_forms(text: Column) -> Column:
    """The valid spans of all four kinds, as (start, rank of the kind, stop, value, word), in this order."""
    def of_kind(rank: int, kind: str) -> Column:
        valid = F.filter(spans_of(text, FORMS[kind]), lambda span: VALID[kind](span["value"]))
        return F.transform(valid, lambda span: F.struct(
            span["start"].alias("start"), F.lit(rank).alias("rank"), span["stop"].alias("stop"), span["value"].alias("value"), span["word"].alias("word")))

    return F.array_sort(F.concat(*[of_kind(rank, kind) for rank, kind in enumerate(KINDS)]))


def open_forms(text: Column) -> Column:
    """Spans of unknown form, with the family of each."""
    def of_family(family: int, form: str) -> Column:
        return F.transform(spans_of(text, form), lambda span: F.struct(
            span["start"].alias("start"), span["stop"].alias("stop"), span["value"].alias("value"), span["word"].alias("word"), F.lit(family).alias("family")))

    return F.concat(*[of_family(family, form) for family, form in enumerate(CANDIDATES)])


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                       rounds: int = 3, least_trust: float = 0.9, least_seeds: int = 5) -> DataFrame:
    """``id_col`` with ``base`` (spans of known form) and ``spans`` (these and the discovered ones), for every row.

    A span has ``start`` and ``stop`` in code points, stop exclusive, and ``rank``, the number of
    its kind in ``KINDS``.  A pattern may add spans once it has introduced ``least_seeds``
    different identifiers and its trust reaches ``least_trust``.  Null texts count as empty
    and have no spans.  Repeated ids keep a row each; of their texts' discovered spans, each
    row gets those of its own text.
    """
    found, added = _found_spans(docs, id_col, text_col, rounds, least_trust, least_seeds)
    return found.join(added, "_text", "left").select(id_col, _bare(F.col("_known")).alias("base"), _all_spans().alias("spans"))


def mask_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                       rounds: int = 3, least_trust: float = 0.9, least_seeds: int = 5) -> DataFrame:
    """``docs`` with each span that ``find_personal_data`` gives replaced by its kind in brackets.

    Rows, columns and texts without personal data stay as they are; so do null texts.
    """
    found, added = _found_spans(docs, id_col, text_col, rounds, least_trust, least_seeds)
    spans = (found.where((F.size("_known") > 0) | (F.size("_open") > 0)).join(added, "_text", "left")
             .select("_text", _all_spans().alias("_spans")).where(F.size("_spans") > 0).dropDuplicates(["_text"]))
    masked = F.when(F.col("_spans").isNull(), F.col(text_col)).otherwise(mask_spans(F.col(text_col), F.col("_spans")))
    return docs.withColumn("_text", F.xxhash64(text_col)).join(spans, "_text", "left").withColumn(text_col, masked).select(*docs.columns)


def _bare(spans: Column) -> Column:
    return F.transform(spans, lambda span: F.struct(span["start"].alias("start"), span["rank"].alias("rank"), span["stop"].alias("stop")))


def _all_spans() -> Column:
    known = _bare(F.col("_known"))
    return F.array_sort(F.concat(known, F.coalesce("_added", F.slice(known, 1, 0))))


def _found_spans(docs: DataFrame, id_col: str, text_col: str, rounds: int, least_trust: float, least_seeds: int) -> tuple[DataFrame, DataFrame]:
    """Each row's spans of known form and those of unknown form, and, by hash of the text, those that patterns add."""
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = (docs.select(F.col(id_col), F.xxhash64(text).alias("_text"), known_forms(text).alias("_known"), open_forms(text).alias("_open"))
             .select(id_col, "_text", "_known", F.filter("_open", lambda span: ~F.exists(
                 "_known", lambda known: (known["start"] < span["stop"]) & (span["start"] < known["stop"]))).alias("_open"))
             .checkpoint())
    patterns = _discover(found, rounds, least_trust, least_seeds)
    added = (found.where(F.size("_open") > 0).select("_text", F.explode("_open").alias("span")).distinct()
             .join(patterns, (F.col("span.word") == F.col("word")) & (F.col("span.family") == F.col("family")))
             .groupBy("_text").agg(F.collect_set(F.struct("span.start", "rank", "span.stop")).alias("_added")))
    return found, added


def _discover(found: DataFrame, rounds: int, least_trust: float, least_seeds: int) -> DataFrame:
    """(word, family, rank) of the patterns that may introduce identifiers of unknown form."""
    family = F.get(F.array(*map(F.lit, FAMILIES)), F.col("s.rank"))
    seeds = found.select(F.explode("_known").alias("s")).select("s.word", family.alias("family"), "s.value", "s.rank")
    others = found.select(F.explode("_open").alias("s")).select("s.word", "s.family", "s.value", F.lit(None).cast("int").alias("rank"))
    edges = seeds.unionAll(others).where("word != ''").distinct().checkpoint()
    known = edges.where("rank is not null").select("family", "value", F.lit(1.0).alias("trust")).distinct()
    trust = known
    for _ in range(rounds):
        patterns = (edges.join(trust, ["family", "value"], "left").groupBy("word", "family")
                    .agg(F.avg(F.coalesce("trust", F.lit(0.0))).alias("sure"), F.count("rank").alias("seeds"), F.mode("rank", True).alias("rank")))
        unknown = (edges.where("rank is null").join(patterns.where(F.col("seeds") >= least_seeds).select("word", "family", "sure"), ["word", "family"])
                   .groupBy("family", "value").agg(F.avg("sure").alias("trust")))
        trust = known.unionAll(unknown)
    return patterns.where(F.col("rank").isNotNull() & (F.col("seeds") >= least_seeds) & (F.col("sure") >= least_trust)).select("word", "family", "rank")


def mask_spans(text: Column, spans: Column) -> Column:
    """``text`` with each span (start, rank, stop) replaced by its kind in brackets; overlapping ones become one."""
    names = F.array(*[F.lit(f"[{kind}]") for kind in KINDS])
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(so_far: Column, span: Column) -> Column:
        fresh = span["start"] >= so_far["at"]
        between = F.substring(text, so_far["at"] + 1, span["start"] - so_far["at"])
        return F.struct(F.greatest(so_far["at"], span["stop"]).alias("at"),
                        F.when(fresh, F.concat(so_far["out"], between, F.get(names, span["rank"]))).otherwise(so_far["out"]).alias("out"))

    masked = F.aggregate(spans, start, step, lambda end: F.concat(end["out"], F.substring(text, end["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, masked).otherwise(text)
