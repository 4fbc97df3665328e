"""Secrets in documents: candidate strings, with false positives removed by a random forest.

Long strings with a digit are candidates, and so is what is assigned to a credential's name. Each gets features from its length, its character
transitions, the share that dictionary words cover, the document's path and the words around it. A
random forest trained on labelled findings scores every candidate. All steps are DataFrame and MLlib
operations inside the JVM.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import free_name
from tessera.session import workspace
from tessera.tables import read_table, spread

LEAST_LENGTH = 16
#: Labelled findings used for training at most, in expectation.
TRAINING_FINDINGS = 20_000
MASK = "[secret]"
# A value with what stands between it and the value before. Names, which a colon or equals sign follows, aren't values.
# \G keeps the search linear: each match starts where the last one ended.
_VALUES = (r"(?s)\G(.*?)(?<=^|[=:\"'`(<\[{,;&|@])([A-Za-z0-9+/_.~-]{4,}={0,2})"
           r"(?=$|[\"'`)>\];,.$%&*#@}|])(?![\"'`]?\]?\s*[=:])")
# Words that often make up identifiers, paths and prose; what they cover isn't random.
DICTIONARY = ("about after before build cache class client color config content count data date default document error "
              "example false field file first function group header home html image index item last level license line "
              "link list local login main message method model module name network next node null number object option "
              "order output package page param path post public query read release request result return script server "
              "service session size source start state static status string style system table test text time title "
              "token true type update user value version view window with world www").split()
LETTER_PAIRS = "th he in er an re on at en nd ti es or te of ed is it al ar st to nt ng se ha as ou io le ve co me de hi".split()
# Names of credentials, and of things that look random but are public.
SECRET_NAMES = r"(?i)(token|secret|passw|pwd|api_?key|apikey|access_?key|private_?key|auth|credential|bearer|signature)"
PUBLIC_NAMES = r"(?i)\b(example|dummy|sample|commit|revision|checksum|sha\d*|md5|digest|etag|uuid|guid|isbn|order|invoice)\b"
TEST_PATHS = r"(?i)(test|example|sample|fixture|mock|docs?/|demo)"
# A credential's name right before a value, with the sign that assigns it.
ASSIGNED = (r"(?i)(token|secret|passw(or)?d|passwd|pwd|passphrase|api_?key|access_?key|private_?key|auth|credentials?|signature)"
            r"([_-]?(key|id|value|token))?[\"'`\]]*\s*(=>|[=:]+)\s*[\"'`(\[{]*$")
# Key formats of well-known services.
KNOWN_KEYS = r"^(AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|sk_live_[A-Za-z0-9]{20,}|xox[abprs]-[A-Za-z0-9-]{10,}|AIza[\w-]{35})$"
FEATURES = ["length", "switches", "pairs", "covered", "digits", "vowels", "hex", "test_path", "named", "assigned", "public"]


def candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """(doc_id, path, word, value, before, after) for every candidate; word counts from 0.

    A word may hold several. ``before`` is what stands between a value and the one before it in its
    word, and for the first one also the two words in front. ``after`` is the next word, for the last
    one. Null and empty texts have no candidates. A null path counts as empty.
    """
    words = docs.select("doc_id", F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path"),
                        F.split(F.coalesce("text", F.lit("")), r"\s+").alias("words"))
    signs = lambda w: w.contains("=") | w.contains(":")
    worth = lambda w, last, second: w.isNotNull() & ((F.length(w) >= LEAST_LENGTH) | (
        (signs(w) | signs(last)) & F.concat_ws(" ", second, last, w).rlike(SECRET_NAMES)))
    # Words are zipped with the two before them; looking these up by place could split the text again for every word.
    none = F.array(F.lit(""))
    zipped = F.arrays_zip(F.col("words"), F.concat(none, "words"), F.concat(none, none, "words"), F.slice("words", F.lit(2), F.size("words")))
    places = F.filter(F.transform(zipped, lambda z, i: F.when(worth(z["words"], z["1"], z["2"]), F.struct(
        i.cast("long").alias("word"), z["words"].alias("own"), F.concat_ws(" ", z["2"], z["1"]).alias("front"),
        F.coalesce(z["3"], F.lit("")).alias("next")))), lambda c: c.isNotNull())
    found = words.select("doc_id", "path", F.explode(places).alias("c")).select("doc_id", "path", "c.*")
    part = lambda group: F.regexp_extract_all("own", F.lit(_VALUES), F.lit(group))
    each = found.withColumn("values", F.arrays_zip(part(1).alias("lead"), part(2).alias("value"))).select(
        "doc_id", "path", "word", "front", "next", F.size("values").alias("n"), F.posexplode("values").alias("k", "v"))
    return (each.select("doc_id", "path", "word", F.col("v.value").alias("value"),
                        F.when(F.col("k") == 0, F.concat("front", F.lit(" "), "v.lead")).otherwise(F.col("v.lead")).alias("before"),
                        F.when(F.col("k") == F.col("n") - 1, F.col("next")).otherwise("").alias("after"))
            .where(_long(F.col("value")) | F.col("before").rlike(ASSIGNED)))


def _long(value: Column) -> Column:
    """Whether a value is a candidate without a credential's name before it."""
    return (F.length(value) >= LEAST_LENGTH) & value.rlike(r"\d")


def with_features(found: DataFrame) -> DataFrame:
    """Candidates with the numeric columns of ``FEATURES``."""
    value, size = F.col("value"), F.length("value")
    count = lambda pattern: F.regexp_count(value, F.lit(pattern))
    flag = lambda test: test.cast("double")
    switches = r"(?<=[a-z])(?![a-z])|(?<=[A-Z])(?![A-Z])|(?<=\d)(?!\d)|(?<=[^A-Za-z\d])(?=[A-Za-z\d])"
    return found.withColumns({
        "length": size.cast("double"), "switches": count(switches) / size, "pairs": count(f"(?i)(?={'|'.join(LETTER_PAIRS)})") / size,
        "covered": 1 - F.length(F.regexp_replace(F.lower(value), "|".join(DICTIONARY), "")) / size,
        "digits": count(r"\d") / size, "vowels": count("(?i)[aeiou]") / size, "hex": flag(value.rlike(r"^[0-9a-fA-F]+$")),
        "test_path": flag(F.col("path").rlike(TEST_PATHS)), "named": flag(F.col("before").rlike(SECRET_NAMES)),
        "assigned": flag(F.col("before").rlike(r"[=:]\s*[\"']?$")),
        "public": flag(F.concat_ws(" ", "before", "after").rlike(PUBLIC_NAMES))})


def seed_labels(found: DataFrame) -> DataFrame:
    """Labelled findings by strict rules, for corpora without reviewed ones.

    Keys of known formats and random values assigned to a credential's name are secrets (1). Plain
    numbers, values under a public name, and values made of dictionary words aren't (0). Other
    candidates get no label; the forest judges them.
    """
    secret = F.col("value").rlike(KNOWN_KEYS) | (
        (F.col("named") == 1) & (F.col("assigned") == 1) & (F.col("public") == 0) & (F.col("covered") < 0.3) & (F.col("digits") < 1))
    public = (F.col("digits") == 1) | (F.col("public") == 1) | (F.col("covered") >= 0.5) | F.col("value").rlike(r"^[\d.:/-]+$")
    return found.withColumn("label", F.when(secret, 1.0).when(public, 0.0)).where("label is not null")


def scan_secrets(docs: DataFrame, labelled: DataFrame | None = None, path: str = "source") -> DataFrame:
    """Every candidate of ``docs`` (doc_id, text, path column) with its score; ``secret`` is score >= 0.5.

    ``labelled`` holds reviewed findings (path, value, before, after, label 0/1). Without it, strict
    rules label the candidates that they are sure of. If only one label occurs, all get it as score.
    """
    workspace(docs.sparkSession)
    found = with_features(candidates(docs, path)).checkpoint()
    train = seed_labels(found) if labelled is None else with_features(labelled).where("label is not null")
    sizes = {r[0]: r[1] for r in train.groupBy(F.col("label").cast("double")).count().collect()}
    plain = ["doc_id", "word", "value"]
    if len(sizes) < 2:
        score = F.lit(float(next(iter(sizes), 0.0)))
        return found.select(*plain, score.alias("score"), (score >= 0.5).alias("secret"))
    # Each label gives up to half of the sample, picked by a hash of the finding.
    share = F.lit(0.0)
    for label, n in sizes.items():
        share = F.when(F.col("label") == label, min(1.0, TRAINING_FINDINGS / 2 / n)).otherwise(share)
    picked = F.pmod(F.xxhash64("value", "before", "after"), F.lit(1_000_000)) < share * 1_000_000
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=40, maxDepth=6, seed=11,
                                    featureSubsetStrategy="onethird", subsamplingRate=0.8)
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(
        train.where(picked).select(*FEATURES, F.col("label").cast("double")))
    score = vector_to_array("probability")[1]
    return model.transform(found).select(*plain, score.alias("score"), (score >= 0.5).alias("secret"))


def mask_secrets(docs: DataFrame, labelled: DataFrame | None = None, path: str = "source") -> DataFrame:
    """``docs`` with every secret in a text replaced by a mask; all rows and other columns stay.

    Secrets are matched to rows by doc_id, so rows sharing an id, null included, share their secrets.
    """
    key, values = free_name(docs, "found_in"), free_name(docs, "secrets")
    found = (scan_secrets(docs, labelled, path).where("secret").groupBy(F.col("doc_id").alias(key))
             .agg(F.collect_set("value").alias(values)))
    return docs.join(found, docs["doc_id"].eqNullSafe(found[key]), "left").withColumn(
        "text", _masked(F.col("text"), F.col(values))).select(*docs.columns)


def _masked(text: Column, values: Column) -> Column:
    return F.when(values.isNull(), text).otherwise(
        F.aggregate(F.array_sort(F.transform(values, lambda v: F.struct((-F.length(v)).alias("size"), v.alias("value")))), text, _without))


def _without(text: Column, found: Column) -> Column:
    """Text with a value masked: long ones everywhere, others, which may be common words, where something is assigned."""
    value = found["value"]
    assigned = F.concat(F.lit(r"(?<=[=:>]\s{0,9}[\"'`(\[{]{0,3})\Q"), value, F.lit(r"\E(?![A-Za-z0-9])"))
    return F.when(_long(value), F.replace(text, value, F.lit(MASK))).otherwise(F.regexp_replace(text, assigned, F.lit(MASK)))


def run_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate secret of every document with its score and verdict."""
    return scan_secrets(spread(read_table(spark, data_dir, "documents").select("doc_id", "text", "source")))
