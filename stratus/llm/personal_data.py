"""Find personal data, and the terms that give it away.

**Direct identifiers** (e-mail and IP addresses, card and phone numbers) are
found by pattern and checked (address parts, Luhn digit, number of digits).

**Disclosing terms** follow from information theory.  For an identifier c and a
term t seen near it, the share of c's information content -log P(c) that t
reveals is

    PMI(c; t) / -log P(c)  =  1 + log P(c | t) / -log P(c)

where P(c | t) is the share of texts with t in which c stands nearby.  A name
that only ever appears beside one address reveals it fully; a common word
reveals nothing.  Terms above the threshold are treated as personal in every
document.  All probabilities count different texts, so copies of a document
change nothing, and a pair needs ``min_support`` different surroundings.  Any word
can be such a term: names in any script and case, user names, customer numbers.

Everything is built from DataFrame functions; texts are only ever reduced to
terms and spans before a shuffle.  NULL texts count as empty.  Documents without
an id are searched for direct identifiers only.  Repeated rows each get the same
spans, and an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.storage import saved
from stratus.llm.text_spans import let, match_spans, once

# Patterns give the same matches as their plain forms but start only where a
# match can start, so long runs of one character class are read once.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}"
CARD = r"[0-9](?<![0-9][0-9])(?<![0-9][ -][0-9])(?:[ -]?[0-9]){13,18}(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"

# Terms are all words; in scripts that put no spaces between words, all runs of two to four characters.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
WORD = rf"[\p{{L}}\p{{M}}\p{{N}}_&&[^{UNSPACED}]]++"
RUNS = tuple(rf"(?=([{UNSPACED}]{{{n}}}))[{UNSPACED}]" for n in (2, 3, 4))  # the run is group 1, so that runs may overlap

KINDS = ("email", "ip", "card", "phone", "term")
_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_VALID_IP = rf"^{_PART}(?:\.{_PART}){{3}}$"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether the digits of a text satisfy the Luhn check."""
    def weighed(digits: Column) -> Column:
        def add(total: Column, i: Column) -> Column:
            d = F.substring(digits, F.length(digits) - i + 1, F.lit(1)).cast("int")
            twice = F.when(d > 4, 2 * d - 9).otherwise(2 * d)
            return total + F.when(i % 2 == 0, twice).otherwise(d)

        return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0

    return let(_digits(value), weighed)


def _tagged(spans: Column, kind: str) -> Column:
    """Spans that sort by start, then by kind as listed in KINDS."""
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), s["end"].alias("end"),
        F.lit(kind).alias("kind"), s["value"].alias("value")))


def direct_identifiers(text: Column) -> Column:
    """Sorted array of struct(start, rank, end, kind, value)."""
    text = F.coalesce(text, F.lit(""))
    found = {
        "email": match_spans(text, EMAIL, "@"),
        "ip": F.filter(match_spans(text, IP, "."), lambda s: s["value"].rlike(_VALID_IP)),
        "card": F.filter(match_spans(text, CARD), lambda s: passes_luhn(s["value"])),
        "phone": F.filter(match_spans(text, PHONE, "+"), lambda s: F.length(_digits(s["value"])).between(10, 15)),
    }
    return F.array_sort(F.concat(*[_tagged(spans, kind) for kind, spans in found.items()]))


def _terms(text: Column) -> Column:
    """The different terms of a text."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    runs = [F.regexp_extract_all(text, F.lit(run), F.lit(1)) for run in RUNS]
    return F.array_distinct(F.when(text.rlike(f"[{UNSPACED}]"), F.concat(words, *runs)).otherwise(words))


def _term_spans(text: Column, terms: Column) -> Column:
    """Where the given terms stand in a text."""
    def whole(run: str) -> Column:
        values = F.regexp_extract_all(text, F.lit(run), F.lit(1))
        return F.zip_with(match_spans(text, run), values, lambda s, v: F.struct(
            s["start"].alias("start"), (s["start"] + F.length(v)).alias("end"), v.alias("value")))

    return F.filter(F.concat(match_spans(text, WORD), *map(whole, RUNS)), lambda s: F.array_contains(terms, s["value"]))


def _surroundings(text: Column, span: Column, width: int) -> Column:
    """Whole words up to ``width`` characters before and after a span."""
    left = F.greatest(span["start"] - width, F.lit(0))
    before = F.substring(text, left + 1, span["start"] - left)
    after = F.substring(text, span["end"] + 1, F.lit(width))
    before = F.when(left > 0, F.regexp_replace(before, rf"^[^\s{UNSPACED}]+", "")).otherwise(before)
    after = F.when(F.length(after) == width, F.regexp_replace(after, rf"[^\s{UNSPACED}]+$", "")).otherwise(after)
    return F.concat_ws(" ", before, after)


def disclosing_terms(docs: DataFrame, threshold: float = 0.8, min_support: int = 3, width: int = 80) -> DataFrame:
    """(doc_id, terms): the terms of each document that reveal some identifier of the corpus."""
    near = F.transform(direct_identifiers(F.col("text")), lambda s: F.struct(
        s["value"].alias("entity"), _surroundings(F.col("text"), s, width).alias("around")))
    digest = F.xxhash64("text").alias("digest")  # stands for the text wherever different texts are counted
    mentions = saved(
        docs.select(digest, once(near).alias("near")).select("digest", F.explode("near").alias("m"))
        .select("digest", "m.entity", "m.around").distinct(), "identifier_mentions")
    total = docs.select(digest).distinct().count()
    entities = mentions.groupBy("entity").agg(F.count_distinct("digest").alias("mentions"))
    nearby = (
        mentions.select("entity", "digest", F.xxhash64("around").alias("around"), once(_terms(F.col("around"))).alias("terms"))
        .select("entity", "digest", "around", F.explode("terms").alias("term"))
    )

    def revealed(texts: str) -> Column:
        content = -F.log(F.least(F.col("mentions") / F.lit(float(total + 1)), F.lit(0.999)))
        return 1 + F.log(F.col("together") / F.col(texts)) / content

    # A term stands in at least as many texts as it does near identifiers; this drops common words before all texts are read.
    common = nearby.groupBy("term").agg(F.count_distinct("digest").alias("texts_nearby"))
    pairs = (
        nearby.groupBy("entity", "term").agg(F.count_distinct("digest").alias("together"), F.count_distinct("around").alias("support"))
        .where(F.col("support") >= min_support).join(entities, "entity").join(common, "term").where(revealed("texts_nearby") >= threshold)
    )
    pairs = saved(pairs, "identifier_terms")
    held = saved(
        docs.select("doc_id", digest, once(_terms(F.col("text"))).alias("terms")).select("doc_id", "digest", F.explode("terms").alias("term"))
        .join(pairs.select("term").distinct(), "term", "left_semi"),
        "term_documents")
    spread = held.groupBy("term").agg(F.count_distinct("digest").alias("texts"))
    terms = pairs.join(spread, "term").where(revealed("texts") >= threshold).select("term").distinct()
    return held.join(terms, "term", "left_semi").where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.collect_set("term").alias("terms"))


def find_personal_data(docs: DataFrame, threshold: float = 0.8, min_support: int = 3) -> DataFrame:
    """(row, base, spans): every row of ``docs`` with its direct identifiers and with all spans."""
    terms = saved(disclosing_terms(docs, threshold, min_support), "disclosing_terms")
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.struct("*").alias("row"))
    rows = rows.join(terms, "doc_id", "left")
    named = _term_spans(F.col("text"), F.col("terms"))
    base = direct_identifiers(F.col("text"))
    both = F.when(F.col("terms").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", _tagged(named, "term"))))
    return rows.select("row", "text", "terms", once(base).alias("base")).select("row", "base", both.alias("spans"))


def sanitised(text: Column, spans: Column) -> Column:
    """The text with every span generalised to its kind, e.g. ``[email]``; overlapping spans become one, of the first one's kind."""
    def replace(done: Column, span: Column) -> Column:
        kept = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        new = F.struct(span["end"].alias("at"), F.concat(done["out"], kept, F.lit("["), span["kind"], F.lit("]")).alias("out"))
        longer = F.struct(F.greatest(done["at"], span["end"]).alias("at"), done["out"].alias("out"))
        return F.when(span["start"] >= done["at"], new).otherwise(longer)

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(spans, start, replace, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
