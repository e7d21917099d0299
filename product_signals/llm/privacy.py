"""Personal data in texts, and the words that give it away.

Email addresses, IP addresses, card numbers and phone numbers are found by their form. Beside
them, a word can identify someone as well as the address it usually stands next to. For a word t
and a protected value e, documents are counted that hold t, that hold e, and that have t near e;
the share of e's information that t discloses is PMI(t, e) / -log p(e). Words that disclose more
than the threshold are marked too, wherever they stand, and sanitised texts carry the kind of
each marked span in its place. All of it is built-in functions.

Defined cases: NULL and empty texts have no spans; documents without an id get spans by form
only; a word counts as evidence only from several different surroundings, so copies of one text
prove nothing; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
TERM = "term"  # kind of the words marked for what they disclose
DISCLOSED = 0.9  # share of a protected value's information
SURROUNDINGS = 3  # different ones in which a word must stand near the value
NEAR = 100  # characters to either side
SENT_TERMS = 1_000_000  # words small enough in number to send to every executor

# Equal to the plain forms, with possessive quantifiers and fixed starting points so that long runs take linear time.
_FORMS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
_LETTER = r"0-9A-Za-z\x{80}-\x{10FFFF}"
_WORD = f"[{_LETTER}]+"


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Every second digit from the right counts double, by its digit sum; the total ends in 0."""
    doubled = F.transform(F.split(F.reverse(digits), "(?!^)(?!$)"), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(d)) % 10 == 0


def _holds(kind: str, found: Column) -> Column:
    """Whether text of the right form is an instance of its kind."""
    if kind == "ip":
        return found.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")
    if kind == "card":
        return F.when(F.length(found) < 13, False).otherwise(F.length(_digits(found)).between(13, 19) & _luhn(_digits(found)))
    if kind == "phone":
        return F.length(_digits(found)).between(9, 15)
    return F.lit(True)


def _spans(text: Column, pattern: str | Column, kind: str) -> Column:
    """kind, first, end (code points, end exclusive) and value of every match that holds.

    The texts between the matches give the places: a match starts where the texts and matches before it end.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    between = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<kind:string,first:int,end:int,value:string>>").alias("out"))
    pieces = F.arrays_zip(F.slice(between, 1, F.size(found)).alias("gap"), found.alias("value"))

    def add(state: Column, piece: Column) -> Column:
        first = state["at"] + F.length(piece["gap"])
        end = first + F.length(piece["value"])
        span = F.struct(F.lit(kind).alias("kind"), first.alias("first"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(_holds(kind, piece["value"]), F.concat(state["out"], F.array(span))).otherwise(state["out"]).alias("out"))
    return F.when(F.size(found) > 0, F.aggregate(pieces, start, add)["out"]).otherwise(start["out"])


def personal_data(text: Column) -> Column:
    """All spans found by form, by kind as in ``KINDS`` and then by place."""
    content = F.coalesce(text, F.lit(""))
    return F.concat(*[_spans(content, _FORMS[k], k) for k in KINDS])


def disclosing_terms(found: DataFrame, disclosed: float = DISCLOSED, surroundings: int = SURROUNDINGS) -> DataFrame:
    """id and terms: the disclosing words of each document in ``found`` (id, text, spans)."""
    # One character more than is near shows whether the outermost word is cut in two; such a word goes.
    before = F.when(F.col("span.first") > NEAR, F.regexp_replace(F.expr(f"substring(text, span.first - {NEAR}, {NEAR + 1})"), rf"(?s)^(?:{_WORD}|.)", "")
                    ).otherwise(F.expr("substring(text, 1, span.first)"))
    after = F.when(F.length("text") > F.col("span.end") + NEAR, F.regexp_replace(F.expr(f"substring(text, span.end + 1, {NEAR + 1})"), rf"(?s)(?:{_WORD}|.)\z", "")
                   ).otherwise(F.expr("substring(text, span.end + 1)"))
    around = F.concat_ws(" ", before, after)
    near = (found.where("size(spans) > 0").select("id", "text", F.explode("spans").alias("span"))
            .select("id", F.lower("span.value").alias("value"), F.lower(around).alias("around")).checkpoint())
    pairs = (near.select("id", "value", F.xxhash64("around").alias("around"),
                         F.explode(F.array_distinct(F.regexp_extract_all("around", F.lit(_WORD), F.lit(0)))).alias("term"))
             .groupBy("value", "term", "id").agg(F.min("around").alias("around"))
             .groupBy("value", "term", "around").agg(F.count("*").alias("n"))
             .groupBy("value", "term").agg(F.sum("n").alias("n_both"), F.count("*").alias("surroundings"))
             .where(F.col("surroundings") >= surroundings).checkpoint())
    values = near.select("value", "id").distinct().groupBy("value").agg(F.count("*").alias("n_value"))
    words = F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(_WORD), F.lit(0)))).alias("term")
    frequency = found.select(words).groupBy("term").agg(F.count("*").alias("n_term"))
    total = float(found.count())
    information = F.log(total / F.col("n_value"))
    shared = F.log(F.col("n_both") * total / (F.col("n_term") * F.col("n_value")))
    telling = (frequency.join(pairs, "term").join(values, "value")
               .where((information > 0) & (shared >= disclosed * information)).select("term").distinct().checkpoint())
    if telling.count() <= SENT_TERMS:
        telling = F.broadcast(telling)
    return found.select("id", words).join(telling, "term", "left_semi").groupBy("id").agg(F.array_sort(F.collect_set("term")).alias("terms"))


def mark_personal_data(docs: DataFrame, *, key: str = "doc_id", text: str = "text", disclosed: float = DISCLOSED,
                       surroundings: int = SURROUNDINGS) -> DataFrame:
    """``key``, ``text`` and spans (kind, first, end, value) of every document; those of disclosing words come last."""
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = rows.withColumn("spans", personal_data(F.col("text")))
    terms = disclosing_terms(found, disclosed, surroundings)
    pattern = F.concat(F.lit(f"(?iu)(?<![{_LETTER}])(?:"), F.array_join("terms", "|"), F.lit(f")(?![{_LETTER}])"))
    marked = F.when(F.col("terms").isNull(), F.col("spans")).otherwise(F.concat("spans", _spans(F.col("text"), pattern, TERM)))
    return found.join(terms, "id", "left").select(F.col("id").alias(key), F.col("text").alias(text), marked.alias("spans"))


def sanitised(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; of overlapping spans the first counts."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))

    def add(state: Column, s: Column) -> Column:
        kept = F.concat(state["out"], F.array(F.substring(text, state["at"] + 1, s["first"] - state["at"]), F.concat(F.lit("["), s["kind"], F.lit("]"))))
        fresh = s["first"] >= state["at"]
        return F.struct(F.when(fresh, s["end"]).otherwise(F.greatest(state["at"], s["end"])).alias("at"), F.when(fresh, kept).otherwise(state["out"]).alias("out"))
    in_order = F.array_sort(F.transform(spans, lambda s: F.struct(s["first"].alias("first"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.aggregate(in_order, start, add, lambda s: F.concat(F.array_join(s["out"], ""), F.substring(text, s["at"] + 1, F.length(text))))
