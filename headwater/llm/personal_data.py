"""Personal data in texts: e-mail and IP addresses, card and phone numbers, and identifiers told by context.

Four kinds have fixed forms. ``labelled`` finds identifiers of other forms by bootstrapping:

1. Every value in the corpus that looks like an identifier is an instance. The words before it are
   its lexical patterns: a label, as in ``passport: X1``, or the last two and the last three words, as
   in ``passport number is X1``. Values of a fixed form are the seeds.
2. An instance is certain if it is a seed or also occurs with another trusted pattern. A pattern is
   trusted if enough of its different instances are certain, in number and as a share. This repeats
   until no more patterns become trusted, so trust spreads from pattern to pattern.
3. All instances of trusted patterns are personal data.

Only SQL functions are used. Texts are read once; what goes through joins are patterns and values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headwater.llm.spans import SPAN_TYPE, as_text, kinds_in_order, let, located, running
from headwater.session import checkpoint_root

BASE_KINDS = ("email", "ip", "card", "phone")
# The least share and number of a trusted pattern's different instances that are certain.
LEAST_TRUST = 0.5
LEAST_CERTAIN = 3

# Possessive parts and the tests before the first character keep long runs from being read twice.
_EMAIL = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_OCTETS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}"
# A value with all the words before it. Only where such a run of words begins is it read, so once.
_RUN = r"(?:\G|(?<![A-Za-z_])(?<![A-Za-z_]\x20))(?=\x20?[A-Za-z_]++[\"']?[\x20:=#])"
_BEFORE = r"\x20?(?:[A-Za-z_]++\x20)*+(?:(?:[A-Za-z_]++[\"']?\x20?)?[:=#]\x20?)?[\"'(]?"
_VALUE = r"(?=[A-Za-z._%+()-]*+[0-9@])[A-Za-z0-9+(][A-Za-z0-9@._%+()-]*+(?:\x20[0-9(][0-9()-]*+)*+"


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _valid(kind: str, found: Column) -> Column:
    """Whether a match has the numbers its kind asks for."""
    if kind == "ip":
        return found.rlike(_OCTETS)
    if kind == "card":
        return F.call_function("luhn_check", _digits(found))
    if kind == "phone":
        return F.length(_digits(found)).between(9, 15)
    return F.lit(True)


def personal_spans(text: Column) -> dict[str, Column]:
    """For every fixed kind, the array of ``start, end, found`` in ``text``."""
    found = {
        "email": F.when(text.contains("@"), located(text, rf"(?:\G|(?<![A-Za-z0-9._%+-])){_EMAIL}")),
        "ip": located(text, rf"(?<![0-9]){_IP}"),
        "card": located(text, rf"(?<![0-9])(?<![0-9][ -]){_CARD}"),
        "phone": F.when(text.contains("+"), located(text, _PHONE)),
    }
    none = F.array().cast(SPAN_TYPE)
    valid = lambda kind: lambda s: _valid(kind, s["found"])
    return {kind: F.coalesce(F.filter(spans, valid(kind)), none) for kind, spans in found.items()}


def _instances(text: Column) -> Column:
    """``patterns, value, start, end, seed`` of every value after words that looks like an identifier."""

    def split_up(span: Column) -> Column:
        before = F.regexp_extract(span["found"], "^" + _BEFORE, 0)
        words = F.lower(before)
        label = F.regexp_extract(words, r"(?<![a-z_])([a-z_]++)[\"']?\x20?[:=#]\x20?[\"'(]?$", 1)
        last = lambda n: F.regexp_extract(words, rf"(?<![a-z_])((?:[a-z_]++\x20){{{n}}})[\"'(]?$", 1)
        named = F.when(label != "", F.array(F.concat(label, F.lit(":"))))
        patterns = F.coalesce(named, F.array_remove(F.array(last(2), last(3)), ""))
        # Marks at the end belong to the sentence.
        value = F.regexp_replace(F.substr(span["found"], F.length(before) + 1), r"[.()%+-]+$", "")
        start = span["start"] + F.char_length(before)
        return let(
            F.struct(value.alias("value"), start.alias("start")),
            lambda v: F.struct(
                patterns.alias("patterns"),
                v["value"].alias("value"),
                v["start"].alias("start"),
                (v["start"] + F.char_length(v["value"])).alias("end"),
                (
                    v["value"].rlike(f"^{_EMAIL}$")
                    | (v["value"].rlike(f"^{_IP}$") & _valid("ip", v["value"]))
                    | (v["value"].rlike(f"^{_CARD}$") & F.coalesce(_valid("card", v["value"]), F.lit(False)))
                    | (v["value"].rlike(f"^{_PHONE}$") & _valid("phone", v["value"]))
                ).alias("seed"),
            ),
        )

    pairs = F.transform(located(text, _RUN + _BEFORE + _VALUE), split_up)
    return F.filter(pairs, lambda p: p["seed"] | (F.length(_digits(p["value"])) >= 4))


def _trusted_patterns(pairs: DataFrame) -> DataFrame:
    """Patterns whose instances are mostly personal data, from rows of ``pattern, value, seed``."""
    edges = pairs.groupBy("pattern", "value").agg(F.max("seed").alias("seed")).checkpoint()

    def judged(certain: Column, rows: DataFrame) -> DataFrame:
        score = certain.cast("int")
        enough = (F.avg(score) >= LEAST_TRUST) & (F.sum(score) >= LEAST_CERTAIN)
        return rows.groupBy("pattern").agg(enough.alias("enough")).where("enough").select("pattern").checkpoint()

    trusted, known = judged(F.col("seed"), edges), 0
    while (found := trusted.count()) > known:
        known = found
        marked = edges.join(trusted.withColumn("own", F.lit(1)), "pattern", "left").fillna(0, ["own"])
        shared = marked.where("own = 1").groupBy("value").agg(F.count("*").alias("all"))
        elsewhere = F.coalesce("all", F.lit(0)) > F.col("own")
        more = judged(F.col("seed") | elsewhere, marked.join(shared, "value", "left"))
        trusted = trusted.union(more).distinct().checkpoint()
    return trusted


def find_personal_data(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's personal data: key, ``text_hash`` and one array of spans per kind.

    One row per input row, repeated rows and null keys included. A null or empty text has empty
    arrays. Places count code points, ends are exclusive, and kinds may overlap one another.
    """
    checkpoint_root(documents.sparkSession)
    body = F.col(text)
    found = documents.select(
        F.col(key).alias("key"),
        F.xxhash64(body).alias("text_hash"),
        *[spans.alias(kind) for kind, spans in personal_spans(body).items()],
        _instances(body).alias("pairs"),
    ).checkpoint()
    pairs = found.select("key", "text_hash", F.explode("pairs").alias("pair")).select("key", "text_hash", "pair.*")
    pairs = pairs.withColumn("pattern", F.explode("patterns")).drop("patterns")
    span = F.struct("start", "end", F.col("value").alias("found"))
    discovered = (
        pairs.where(~F.col("seed"))
        .join(_trusted_patterns(pairs), "pattern", "left_semi")
        .groupBy("key", "text_hash")
        .agg(F.array_sort(F.collect_set(span)).alias("labelled"))
        .withColumnsRenamed({"key": "own_key", "text_hash": "own_hash"})
    )
    same = F.col("key").eqNullSafe(F.col("own_key")) & (F.col("text_hash") == F.col("own_hash"))
    return found.join(discovered, same, "left").select(
        F.col("key").alias(key),
        "text_hash",
        *BASE_KINDS,
        F.coalesce("labelled", F.array().cast(SPAN_TYPE)).alias("labelled"),
    )


def personal_data_report(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document the number of finds of each fixed form, a digest of their places, and all spans."""
    base = as_text(kinds_in_order({kind: F.col(kind) for kind in BASE_KINDS}))
    every = as_text(kinds_in_order({kind: F.col(kind) for kind in (*BASE_KINDS, "labelled")}))
    return find_personal_data(documents, key, text).select(
        F.col(key),
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(base, 256).alias("base_sha256"),
        every.alias("spans"),
        F.size("labelled").cast("long").alias("n_labelled"),
    )


def _without(text: Column, spans: Column) -> Column:
    """``text`` with each stretch that ``spans`` cover replaced by ``<KIND>``, of its first span."""

    def rebuilt(chars: Column, ends: Column) -> Column:
        covered = lambda k: F.when(k > 0, F.get(ends, k - 1)).otherwise(F.lit(0).cast("long"))
        between = lambda a, b: F.array_join(F.slice(chars, (a + 1).cast("int"), (b - a).cast("int")), "")
        pieces = F.transform(
            spans,
            lambda s, k: F.when(
                (k == 0) | (s["start"] >= covered(k)),
                F.concat(between(covered(k), s["start"]), F.lit("<"), F.upper(s["kind"]), F.lit(">")),
            ).otherwise(F.lit("")),
        )
        last = F.element_at(ends, -1)
        return F.concat(F.array_join(pieces, ""), between(last, F.size(chars).cast("long")))

    ends = running(F.transform(spans, lambda s: s["end"]), lambda a, b: F.greatest(a, b))
    return let(F.split(text, ""), lambda chars: let(ends, lambda e: rebuilt(chars, e)))


def redact_personal_data(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with all personal data replaced by its kind, such as ``<EMAIL>``.

    Every row and column stays; only ``text`` changes. Null texts stay null.
    """
    every = kinds_in_order({kind: F.col(kind) for kind in (*BASE_KINDS, "labelled")})
    spans = (
        find_personal_data(documents, key, text)
        .select(F.col(key).alias("key"), "text_hash", every.alias("spans"))
        .where(F.size("spans") > 0)
        .dropDuplicates(["key", "text_hash"])
    )
    rows = documents.select(F.struct("*").alias("row"))
    body = F.col("row")[text]
    same = F.col("row")[key].eqNullSafe(F.col("key")) & (F.xxhash64(body) == F.col("text_hash"))
    clean = F.when(F.col("spans").isNotNull(), _without(body, F.col("spans"))).otherwise(body)
    joined = rows.join(spans, same, "left")
    return joined.select(*[clean.alias(c) if c == text else F.col("row")[c].alias(c) for c in documents.columns])
