"""Jobs from stored documents to term counts, vocabularies, feature rows, catalogs and exported files.

Each job is a function of ``(spark, tables_dir)``. Exported files (catalogs, LIBSVM, ARFF, the term
list) are written as ordered text folders to ``output``, replacing what was there, or without it to a
fresh folder in the shared checkpoint directory. The job returns the rows it wrote.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.functions.numbering import number_rows
from mailsift.operators import exchange as ex
from mailsift.operators import features as fx
from mailsift.operators import lexicon as lx
from mailsift.plans import corpus
from mailsift.session import freeze, kept_apart, new_work_dir
from mailsift.sources.textfiles import aside, publish, read_lines, write_lines


def term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw count of each term in each stored document."""
    return corpus.term_frequencies(spark, tables_dir)


def stop_word_term_frequencies(spark: SparkSession, tables_dir: str, list_name: str | None = "stop") -> DataFrame:
    """Term counts per document, leaving out the stems of a stop-word list."""
    stops = lx.stop_terms(corpus.word_lists(spark, tables_dir), list_name)
    return fx.term_frequencies(corpus.documents(spark, tables_dir), stops)


def match_lexicon(spark: SparkSession, tables_dir: str, list_name: str = "manual") -> DataFrame:
    """Counts of keyword-list terms in each document, one row per matching list line."""
    lex = corpus.keyword_lexicon(spark, tables_dir, list_name)
    return fx.match_lexicon(fx.term_frequencies(corpus.documents(spark, tables_dir), keep_terms=lex), lex)


def feature_matrix(spark: SparkSession, tables_dir: str, lexicon: str = "manual") -> DataFrame:
    """One sparse feature row per stored document over a keyword list or the vocabulary."""
    return corpus.features(spark, tables_dir, lexicon)


def build_unigram_vocabulary(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Every distinct stored term with a dense feature id, also written as an ordered term list."""
    vocab = corpus.vocabulary(spark, tables_dir)
    write_lines(vocab.withColumnRenamed("term", "line"), output or new_work_dir(spark, "vocabulary"), ["feature_id"])
    return vocab


def write_split_catalogs(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Train and test catalogs and the truth table, written as space-separated text (see :func:`save_catalogs`).

    Returns the catalog rows ``(split, row_no, doc_id, y)``.
    """
    catalog = corpus.catalogs(spark, tables_dir)
    save_catalogs(catalog, output or new_work_dir(spark, "catalogs"))
    return catalog


def save_catalogs(catalog: DataFrame, path: str) -> None:
    """Write ``<path>/catalog/split=<split>`` (row order) and ``<path>/truth`` (id order), replacing them."""
    write_lines(ex.catalog_lines(catalog), f"{path}/catalog", ["row_no"], partition_by=["split"])
    write_lines(ex.truth_lines(catalog), f"{path}/truth", ["doc_id"])


def load_catalogs(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """``(catalog, truth)`` read back from :func:`save_catalogs` output."""
    catalog = ex.parse_catalog_lines(read_lines(spark, f"{path}/catalog", group_by=["split"]))
    truth = ex.parse_truth_lines(read_lines(spark, f"{path}/truth"))
    return catalog, truth


def read_catalogs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows parsed back from the written catalog files."""
    path = new_work_dir(spark, "catalogs")
    save_catalogs(corpus.catalogs(spark, tables_dir), path)
    catalog, _truth = load_catalogs(spark, path)
    return catalog


def route_by_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train for ids in the train catalog, test for every other stored document."""
    train = corpus.catalogs(spark, tables_dir).where(F.col("split") == "train")
    return fx.route_by_catalog(corpus.documents(spark, tables_dir), train)


def libsvm_lines(spark: SparkSession, tables_dir: str, lexicon: str) -> DataFrame:
    """LIBSVM lines of all labelled documents over a keyword list or the vocabulary, computed once."""
    return freeze(ex.libsvm_lines(corpus.features(spark, tables_dir, lexicon), corpus.catalogs(spark, tables_dir)))


def _export_libsvm(spark: SparkSession, tables_dir: str, lexicon: str, output: str | None) -> DataFrame:
    rows = libsvm_lines(spark, tables_dir, lexicon)
    write_lines(rows, output or new_work_dir(spark, "libsvm"), ["row_no"], partition_by=["split"])
    return rows


def export_wordlist_libsvm(
    spark: SparkSession, tables_dir: str, list_name: str = "manual", output: str | None = None
) -> DataFrame:
    """Train and test LIBSVM files of keyword counts, lines in catalog order."""
    return _export_libsvm(spark, tables_dir, list_name, output)


def export_unigram_libsvm(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Train and test LIBSVM files over the whole vocabulary, lines in catalog order."""
    return _export_libsvm(spark, tables_dir, "vocabulary", output)


def arff_attributes(spark: SparkSession, tables_dir: str, list_name: str = "manual") -> DataFrame:
    """``(feature_id, word, term)`` of the cleaned keyword list used as ARFF attributes."""
    cleaned = lx.clean_word_list(lx.read_word_list(corpus.word_lists(spark, tables_dir), list_name))
    return lx.stem_word_list(cleaned)


def arff_lines(spark: SparkSession, tables_dir: str, list_name: str = "manual") -> DataFrame:
    """Header and data lines of the sparse ARFF file, computed once."""
    attrs = arff_attributes(spark, tables_dir, list_name)
    docs = corpus.documents(spark, tables_dir).where(F.col("label").isNotNull())
    labelled = docs.select("doc_id", "label").join(kept_apart(fx.feature_matrix(docs, attrs).select("doc_id", "entries")), "doc_id")
    ordered = number_rows(labelled, ["doc_id"], name="ordinal")
    return freeze(ex.arff_header(attrs.select("feature_id", "word")).unionByName(ex.arff_data(ordered, attrs.count())))


def export_wordlist_arff(
    spark: SparkSession, tables_dir: str, list_name: str = "manual", output: str | None = None
) -> DataFrame:
    """One sparse ARFF file of cleaned keyword counts and classes for all labelled documents."""
    lines = arff_lines(spark, tables_dir, list_name)
    write_lines(lines, output or new_work_dir(spark, "arff"), ["section", "ordinal"])
    return lines


def publish_exchange_files(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write every file that an outside trainer needs into ``output``, and list them with their sizes.

    These are the catalogs of both splits and the true classes, the vocabulary, the sparse rows of both
    splits over the keywords (``sparse0``) and over the vocabulary (``sparse2``), and the ARFF file. Line n of
    a split's catalog and of its sparse rows is the same document. Each name is a folder of parts that
    follow each other. All are written aside first and then take the places of earlier ones.
    """
    output = (output or new_work_dir(spark, "exchange")).rstrip("/")
    catalog = corpus.catalogs(spark, tables_dir)
    terms = corpus.vocabulary(spark, tables_dir).select("feature_id", F.col("term").alias("line"))
    by_split = {
        "{}Catalog.txt": ex.catalog_lines(catalog),
        "sparse0_{}.txt": libsvm_lines(spark, tables_dir, "manual"),
        "sparse2_{}.txt": libsvm_lines(spark, tables_dir, "vocabulary"),
    }
    parts = {name.format(split): (lines.where(F.col("split") == split), ["row_no"]) for name, lines in by_split.items() for split in ("train", "test")}
    parts |= {
        "truth.txt": (ex.truth_lines(catalog), ["doc_id"]),
        "allgram.txt": (terms, ["feature_id"]),
        "wekaAll.arff": (arff_lines(spark, tables_dir), ["section", "ordinal"]),
    }
    new = aside(f"{output}/files")
    for name, (lines, order) in parts.items():
        write_lines(lines, f"{new}/{name}", order)
    publish(spark, {f"{new}/{name}": f"{output}/{name}" for name in parts})
    names = spark.createDataFrame([(name,) for name in parts], "name string")
    found = reduce(DataFrame.unionByName, (spark.read.option("lineSep", "\n").text(f"{output}/{name}").withColumn("name", F.lit(name)) for name in parts))
    sizes = found.groupBy("name").agg(F.count(F.lit(1)).alias("lines"), F.sum(F.octet_length("value") + 1).alias("bytes"))
    none = F.lit(0).cast("long")
    return names.join(F.broadcast(sizes), "name", "left").select("name", F.coalesce("lines", none).alias("lines"), F.coalesce("bytes", none).alias("bytes"))


def approx_vocabulary_size(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct terms overall and per split, from mergeable HyperLogLog++ sketches.

    With a relative standard deviation of 1%, the estimate is within 2% of the exact count with
    probability about 0.95; the sketches combine map-side, so no term list is ever shuffled.
    """
    terms = corpus.documents(spark, tables_dir).select("split", F.explode(F.split("text", " ")).alias("term")).where(
        F.col("term") != ""
    )
    per = terms.rollup("split").agg(F.approx_count_distinct("term", rsd).alias("estimate"))
    return per.select(F.coalesce("split", F.lit("all")).alias("scope"), F.col("estimate").cast("long"))
