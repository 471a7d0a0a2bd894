"""Personal data in texts, and the words that would give it away.

Addresses and numbers are found by their form.  Taking them out is not enough
where a rare word always comes with one of them: who reads the word can tell
whose address was there.  Over the whole corpus, a word's disclosure of an
entity is the share of the entity's information content that the word carries,
``log(p(entity | word) / p(entity)) / -log p(entity)``.  Words at or above a
threshold are marked too.  A document is judged by what the others show, so a
word that only one text has tells nothing, and copies of a text are one text.  Everything here is made of DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwire.llm.components import components
from tripwire.llm.storage import result_of, stored

_LOCAL = "[A-Za-z0-9._%+-]"
_DOMAIN = "[A-Za-z0-9-]"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Kinds in the order in which spans are listed: the form, what a text needs to have any, and a
#: condition on what was found.  Quantifiers don't give back what they took, and a search doesn't
#: start inside a run that it has already tried, so the time is in proportion to the text.
KINDS = {
    "email": (rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_DOMAIN}++(?:\.{_DOMAIN}++)++", "@", "true"),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".",
           rf"m.value rlike '^{_BYTE}(?:[.]{_BYTE}){{3}}$'"),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", "",
             "length(regexp_replace(m.value, '[^0-9]', '')) between 13 and 19"
             " and luhn_check(regexp_replace(m.value, '[^0-9]', ''))"),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", "+",
              "length(regexp_replace(m.value, '[^0-9]', '')) between 9 and 15"),
}
#: A word that discloses so much of an entity's information content is marked.
DISCLOSURE = 0.9
#: Weight of an entity's overall frequency in its estimated frequency beside a word.
PRIOR = 0.5
#: Texts that share one of so many sketches, each of so many smallest shingle hashes, count as copies.
SKETCHES, SHINGLES = 24, 3
_WORD = r"\p{L}{3,}"
_SPAN = "struct<kind:string,start:int,end:int,value:string>"
#: Array elements that are gathered at a time.
RUN = 64


def _running(items: Column, step: Callable[[Column, Column], Column],
             make: Callable[[Column, Column], Column], kind: str) -> Column:
    """``make(at, item)`` of every item, with ``at`` carried from item to item by ``step``, from 0.

    An array is copied when it grows, so ``RUN`` results at a time are gathered apart.
    """
    none = F.array().cast(f"array<{kind}>")

    def gathered(items: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.floor(F.size(items) / RUN).cast("int")),
                           lambda i: F.slice(items, i * RUN + 1, F.lit(RUN)))
        return F.aggregate(
            runs, F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{kind}>>").alias("made")),
            lambda a, run: F.aggregate(
                run, F.struct(a["at"].alias("at"), none.alias("made")),
                lambda b, item: F.struct(step(b["at"], item).alias("at"),
                                         F.concat(b["made"], F.array(make(b["at"], item))).alias("made")),
                lambda b: F.struct(b["at"].alias("at"), F.concat(a["made"], F.array(b["made"])).alias("made"))),
            lambda a: F.flatten(a["made"]))

    return F.transform(F.array(items), gathered)[0]  # as a lambda's argument, items are made once


def _found(text: str, pattern: Column, kind: str) -> Column:
    """Spans of all matches: what lies between them says where they are."""
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    steps = F.zip_with(F.slice(F.split(text, pattern, -1), 1, F.greatest(F.size(matches), F.lit(0))),
                       matches, lambda gap, value: F.struct(
                           F.length(gap).alias("gap"), F.length(value).alias("long"), value.alias("value")))
    return _running(
        steps, lambda at, m: at + m["gap"] + m["long"],
        lambda at, m: F.struct(F.lit(kind).alias("kind"), (at + m["gap"]).alias("start"),
                               (at + m["gap"] + m["long"]).alias("end"), m["value"].alias("value")), _SPAN)


def with_entities(docs: DataFrame) -> DataFrame:
    """``docs`` with ``entities``: the spans of all kinds, by kind and then start."""
    none = F.array().cast(f"array<{_SPAN}>")
    text = F.coalesce("text", F.lit(""))
    out = docs.withColumn("_text", text)
    for kind, (form, needs, _) in KINDS.items():
        there = F.col("_text").rlike(form) if not needs else \
            F.col("_text").contains(needs) & F.col("_text").rlike(form)
        out = out.withColumn(f"_{kind}", F.when(there, _found("_text", F.lit(form), kind)).otherwise(none))
    kept = [F.expr(f"filter(_{kind}, m -> {condition})") for kind, (_, _, condition) in KINDS.items()]
    return out.withColumn("entities", F.concat(*kept)).drop("_text", *[f"_{k}" for k in KINDS])


def _copies(texts: DataFrame) -> DataFrame:
    """``node, component``: groups of copies and near-copies among ``texts`` (``doc_id, plain``)."""
    sketches = F.expr(f"""transform(sequence(1, {SKETCHES}), s -> xxhash64(s, transform(sequence(1, {SHINGLES}),
        k -> array_min(transform(shingles, h -> xxhash64(h, s, k))))))""")
    keys = (texts.select("doc_id", F.split(F.lower("plain"), r"[^\p{L}\p{N}]+").alias("w"))
            .select("doc_id", F.expr("""transform(sequence(1, greatest(size(w) - 4, 1)),
                i -> xxhash64(slice(w, i, 5)))""").alias("shingles"))
            .select("doc_id", F.explode(sketches).alias("key")))
    keys = stored(keys, "text_sketches")
    first = keys.groupBy("key").agg(F.min("doc_id").alias("first"))
    return components(keys.join(first, "key").select(F.col("doc_id").alias("a"), F.col("first").alias("b")))


def disclosing_words(docs: DataFrame, disclosure: float = DISCLOSURE) -> DataFrame:
    """``doc_id, words``: the words in a document that give away one of its entities."""
    plain = F.regexp_replace("text", KINDS["email"][0], " ")
    texts = stored(with_entities(docs.select("doc_id", "text")).where("size(entities) > 0 and doc_id is not null")
                   .select("doc_id", plain.alias("plain"),
                           F.expr("array_distinct(transform(entities, e -> lower(e.value)))").alias("entities")),
                   "texts_with_entities")
    mentions = texts.select("doc_id", F.explode("entities").alias("entity")).distinct()
    mentions = mentions.join(mentions.groupBy("entity").agg(F.count("*").alias("n_entity")), "entity")
    rare = -F.log2(F.col("n_entity") / F.lit(max(1, docs.count())))

    counts = (docs.select(F.explode(F.array_distinct(F.transform(
        F.regexp_extract_all(F.lower("text"), F.lit(_WORD), F.lit(0)), lambda w: F.xxhash64(w)))).alias("hash"))
        .groupBy("hash").agg(F.count("*").alias("n_word")).where("n_word > 1"))
    words = (texts.select("doc_id", F.explode(F.array_distinct(F.regexp_extract_all(
        F.lower("plain"), F.lit(_WORD), F.lit(0)))).alias("word")).distinct()
        .withColumn("hash", F.xxhash64("word")).join(counts, "hash").drop("hash"))
    # A word in more documents than this can't disclose the entity, even if it is in all of the entity's.
    most = F.col("n_entity") * (1 + F.pow(F.lit(2.0), rare * (1 - disclosure)))
    pairs = stored(words.join(mentions, "doc_id").where(F.col("n_word") <= most), "words_with_entities")

    copies = _copies(texts.join(pairs.select("doc_id").distinct(), "doc_id", "left_semi"))
    together = (pairs.join(copies, pairs["doc_id"] == copies["node"], "left").groupBy("entity", "word").agg(
        F.first("n_entity").alias("n_entity"), F.first("n_word").alias("n_word"), F.count("*").alias("n_both"),
        F.count_distinct(F.coalesce("component", "doc_id")).alias("different")))
    without = F.greatest(F.col("n_word") - F.col("n_both"), F.lit(0))
    told = F.log2((F.col("different") - 1 + PRIOR * F.pow(F.lit(2.0), -rare))
                  / (F.col("different") - 1 + without + PRIOR)) + rare
    giving = together.where((F.col("different") > 1) & (told >= rare * disclosure)).select("entity", "word")
    return pairs.join(giving, ["entity", "word"], "left_semi").groupBy("doc_id").agg(
        F.sort_array(F.collect_set("word")).alias("words"))


def find(docs: DataFrame, **limits) -> DataFrame:
    """``docs`` (``doc_id, text`` and any others) with ``entities`` and ``terms``, arrays of spans.

    A span has ``kind, start, end, value``; places are code points from 0, the end
    exclusive.  Null texts count as empty and have no spans.  Rows that repeat an
    id are looked at one by one, but share their disclosing words.
    """
    words = result_of(lambda: disclosing_words(docs, **limits), "disclosing_words").select(
        F.col("doc_id").alias("_doc"), F.col("words").alias("_words"))
    form = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("_words", "|"), F.lit(r")(?!\p{L})"))
    none = F.array().cast(f"array<{_SPAN}>")
    return (with_entities(docs).join(words, F.col("doc_id") == F.col("_doc"), "left")
            .withColumn("terms", F.when(F.col("_words").isNotNull() & F.col("text").isNotNull(),
                                        _found("text", form, "term")).otherwise(none))
            .drop("_doc", "_words"))


def listed(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def sanitise(docs: DataFrame, **limits) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind, as in ``[EMAIL]``, and ``n_chars`` to fit.

    Overlapping spans become one, named after the first.
    """
    packed = docs.select("doc_id", "text", F.struct(*docs.columns).alias("_row"))
    spans = F.array_sort(F.transform(F.concat("entities", "terms"), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    # Only spans that start beyond all earlier ones are named; ``clear`` is where those end.
    found = (find(packed, **limits).withColumn("_spans", spans)
             .withColumn("_spans", _running(
                 F.col("_spans"), lambda at, s: F.greatest(at, s["end"]),
                 lambda at, s: F.struct(at.alias("clear"), s["start"].alias("start"), s["end"].alias("end"),
                                        s["kind"].alias("kind")),
                 "struct<clear:int,start:int,end:int,kind:string>")))
    text = F.expr("""concat(array_join(transform(filter(_spans, s -> s.start >= s.clear), s -> concat(
        substring(text, s.clear + 1, s.start - s.clear), '[', upper(s.kind), ']')), ''),
        substring(text, array_max(transform(_spans, s -> s.end)) + 1))""")
    changed = F.size("_spans") > 0
    out = found.withColumn("text", F.when(changed, text).otherwise(F.col("text")))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(changed, F.length("text").cast(docs.schema["n_chars"].dataType)) \
            .otherwise(F.col("_row.n_chars"))
    return out.select(*[new.get(c, F.col("_row")[c]).alias(c) for c in docs.columns])
