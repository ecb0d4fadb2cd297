"""Find personal data, and the words around it that give it away.

Emails, network addresses, card and phone numbers are found by pattern.  Each one is a
protected entity.  A word of the same text discloses it if seeing the word tells almost as
much as seeing the entity: the pointwise mutual information of word and entity, estimated
over all distinct texts, comes close to the information of the entity itself.  That holds for
a name that stands in no other text, also if its entity occurs once only.  Such words are
marked for removal wherever they stand in the text.  Everything runs on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropwatch.llm.common import stored

# Java patterns.  Possessive quantifiers and the look-behind keep matching linear on long
# runs of one character class; they find the same leftmost matches as plain quantifiers.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ADDRESS = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?<![0-9])[0-9]++(?:[\x20-][0-9]++)*+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
TERM = r"\p{L}{4,}+"
KINDS = ("email", "ip", "card", "phone")
DISCLOSES = 0.9        # share of the entity's information that a word may reveal
UNSEEN = 0.5           # texts added to those that hold a word, with the entity as often as by chance
SPAN = "struct<kind:string,start:int,end:int,value:string>"


def matches(text: Column, pattern: str, kind: str, wanted=lambda value: F.lit(True)) -> Column:
    """All wanted matches with code-point positions: the lengths of what lies between them add up."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def step(a: Column, x: Column) -> Column:
        begin = a["at"] + F.length(x["gap"])
        end = begin + F.length(x["value"])
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), x["value"].alias("value"))
        spans = F.when(wanted(x["value"]), F.array_append(a["spans"], span)).otherwise(a["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    pairs = F.zip_with(found, F.slice(between, F.lit(1), F.size(found)),
                       lambda value, gap: F.struct(value.alias("value"), gap.alias("gap")))
    return F.aggregate(pairs, start, step, lambda a: a["spans"])


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """The checksum of card numbers: every second digit from the right counts double."""
    places = F.transform(F.split(F.reverse(number), ""), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(places, F.lit(0), lambda a, d: a + F.when(d > 9, d - 9).otherwise(d)) % 10 == 0


def base_spans(text: Column) -> dict[str, Column]:
    """Spans by kind; a cheap test for what every match must hold comes before each pattern."""
    none = F.array().cast(f"array<{SPAN}>")

    def some(test: Column, pattern: str, kind: str, valid) -> Column:
        return F.when(test, F.filter(matches(text, pattern, kind), lambda x: valid(x["value"]))).otherwise(none)

    return {
        "email": some(text.contains("@"), EMAIL, "email", lambda v: F.lit(True)),
        "ip": some(text.rlike(r"[0-9]\.[0-9]"), ADDRESS, "ip", lambda v: F.forall(
            F.split(v, r"\."), lambda part: part.cast("double") <= 255)),
        "card": some(text.rlike(r"(?:[0-9][\x20-]?){16}"), CARD, "card", lambda v: F.when(
            F.length(digits(v)).between(16, 19), passes_luhn(digits(v))).otherwise(False)),
        "phone": some(text.rlike(r"\+[0-9]"), PHONE, "phone", lambda v: F.length(digits(v)).between(8, 15)),
    }


def folded(text: Column) -> Column:
    """Lower case of the same length: the dotted capital I is the one letter that would become two."""
    return F.lower(F.replace(text, F.lit("\u0130"), F.lit("I")))


def with_words(texts: DataFrame) -> DataFrame:
    """One row per text and distinct word."""
    words = F.array_distinct(F.regexp_extract_all(folded(F.col("text")), F.lit(TERM), F.lit(0)))
    return texts.select("_text", F.explode(words).alias("word"))


def entity_sets(held: DataFrame) -> DataFrame:
    """The entities of each text, those that stand in the same texts as one: _text, owner and with_entity.

    The same words disclose them, so a long list of addresses costs no more than one address.
    """
    entities = held.select("_text", F.explode(F.array_distinct(F.transform("_base", lambda x: F.lower(x["value"])))).alias("entity"))
    sets = entities.groupBy("entity").agg(F.count("*").alias("with_entity"), F.bit_xor("_text").alias("_a"),
                                          F.bit_xor(F.xxhash64("_text")).alias("_b"))
    return (entities.join(sets, "entity")
            .select("_text", F.xxhash64("with_entity", "_a", "_b").alias("owner"), "with_entity").distinct())


def disclosing_words(held: DataFrame, texts: DataFrame) -> DataFrame:
    """The words of each text of ``held`` whose mutual information with one of its entities is at
    least ``DISCLOSES`` of the entity's own: _text and words.

    Counts cover all distinct ``texts``, so copies of one text prove nothing.
    """
    total = float(max(texts.select("_text").distinct().count(), 1))
    known = with_words(texts.dropDuplicates(["_text"])).groupBy("word").agg(F.count("*").alias("with_word"))
    met = with_words(held)
    # No entity is rarer than one text, so words that mostly stand in texts without any disclose none.
    rare = (met.groupBy("word").agg(F.count("*").alias("most")).join(known, "word")
            .where((F.col("most") + UNSEEN) / (F.col("with_word") + UNSEEN) >= total ** (DISCLOSES - 1) * (1 - 1e-9))
            .select("word", "with_word"))
    pairs = stored(met.join(rare, "word").join(entity_sets(held), "_text"), "word-entity-pairs")
    chance = F.col("with_entity") / total
    share = (F.col("both") + UNSEEN * chance) / (F.col("with_word") + UNSEEN)
    own = -F.log2(chance)
    found = (pairs.groupBy("owner", "word", "with_entity", "with_word").agg(F.count("*").alias("both"))
             .where((own > 0) & (own + F.log2(share) >= DISCLOSES * own)).select("owner", "word"))
    return pairs.join(found, ["owner", "word"]).groupBy("_text").agg(F.collect_set("word").alias("words"))


def personal_spans(docs: DataFrame) -> DataFrame:
    """Spans of personal data: doc_id, one array for each kind, and ``terms`` that disclose it.

    Positions are code points, ends exclusive.  Null texts count as empty.  Equal texts get
    the same spans.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("_text", F.xxhash64("text"))
    found = rows.select("*", *[c.alias(k) for k, c in base_spans(F.col("text")).items()])
    held = stored(found.select("_text", "text", F.concat(*KINDS).alias("_base")).where(F.size("_base") > 0)
                  .dropDuplicates(["_text"]), "texts-with-entities")
    terms = matches(F.col("text"), TERM, "term", lambda value: F.array_contains("words", folded(value)))
    terms = (held.join(disclosing_words(held, rows.select("_text", "text")), "_text")
             .select("_text", F.filter(terms, lambda x: ~F.exists("_base", lambda b: (b["start"] < x["end"]) & (
                 x["start"] < b["end"]))).alias("terms")))
    return (found.drop("text").join(terms, "_text", "left")
            .select("doc_id", *KINDS, F.coalesce("terms", F.array().cast(f"array<{SPAN}>")).alias("terms")))


def span_list(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first counts."""
    order = F.array_sort(F.transform(spans, lambda x: F.struct(x["start"], x["end"], x["kind"])))
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(order, begin, lambda a, x: F.when(x["start"] < a["at"], a).otherwise(F.struct(
        x["end"].alias("at"), F.concat(a["out"], F.substring(text, a["at"] + 1, x["start"] - a["at"]), F.lit("["),
                                       x["kind"], F.lit("]")).alias("out"))),
                       lambda a: F.concat(a["out"], F.substring(text, a["at"] + 1, F.length(text))))


def privacy_report(docs: DataFrame) -> DataFrame:
    """One row per document: counts by kind and where the spans lie."""
    found = personal_spans(docs)
    base = F.concat(*KINDS)
    return found.select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS],
                        F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.concat(base, "terms")).alias("spans"))
