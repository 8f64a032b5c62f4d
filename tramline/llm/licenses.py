"""Licence scans of file trees: TF-IDF cosine to templates, then inheritance from the nearest directory.

A notice may head a file, end it or stand anywhere between, so every paragraph and sentence is a passage, and so
is the whole of a licence file. A sentence can be worded in any way around a licence's name, so windows of its words
are also compared with the bare names. Terms are words and pairs of words, weighted by the logarithm of their count
and by how few of all scanned files hold them; a pair counts as rare as its rarer word. Cosines are a join of the
passages' terms with the templates'. Only built-in functions are used.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    array_union,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    lower,
    map_from_arrays,
    max_by,
    md5,
    min_by,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    substring_index,
    transform,
    unhex,
    when,
)

from tramline.llm.arrays import let
from tramline.llm.corpus import broadcast_if_small, row_key, semi_join_keys
from tramline.llm.license_templates import (
    FILLER_WORDS,
    LICENSE_NAMES,
    PADDING_WORDS,
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
)
from tramline.sources.scratch import materialize, materialize_with_count

# SPDX's word for terms that could not be identified.
UNKNOWN = "NOASSERTION"

_LICENSE_FILE_PATTERN = r"(?i)(?:^|/)(?:(?:un)?licen[cs]e|copying)(?:[-_][^/.]*)?(?:\.(?:txt|md|rst|lesser))?$"
_WORD_PATTERN = r"\p{L}++|[0-9]++(?:\.[0-9]++)*+"
# Where passages end: at blank lines, at lines of only comment marks, and after each line or sentence.
_PASSAGE_BREAK_PATTERNS = (r"\n[ \t\r]*+\n", r"\n[ \t\r#*/;-]*+\n", r"\n|[.!?]\s")
# Where a name cannot go on: at the end of a sentence or paragraph, but not of a line.
_SENTENCE_END_PATTERN = r"[.!?](?<!\b[vV]\.)\s|\n[ \t\r#*/;-]*+\n"
# A clause that names a licence in order to say that it is not the file's own.
_NEGATION_PATTERN = (
    r"(?i)\b(?:(?:not|never|no longer)\s++(?:(?:\w+ed|available)\s++)?(?:under|covered by)|unlike|instead of"
    r"|rather than|(?:in)?compatible with)\b[^,;:\n]*?(?=[,;:\n]|\b(?:and|are|but|is)\b|\z)"
)
_VOCABULARY_ROW_BYTES = 128
# So many of the commonest words are listed, to know a least weight of all others. This changes only the cost.
_COMMON_WORDS = 1000


@dataclass(frozen=True)
class _TemplateIndex:
    """The templates and names as sparse vectors, and the weights of all words."""

    # Each ``word`` of the files and templates, with its ``idf``.
    vocabulary: DataFrame
    # The weights of the templates' words. A word that is neither among them nor common has at least ``rare_idf``.
    known: dict[str, float]
    common: list[str]
    rare_idf: float
    # ``term`` and its ``postings``: the templates that hold it, with its weight in their unit vectors.
    terms: DataFrame
    # ``template``, its ``license``, whether it ``is_name``, its ``words``, and the marks among them as ``wanted``.
    templates: DataFrame
    # A passage without any of the first words cannot reach the threshold, nor a window without any of the second.
    cues: list[str]
    name_cues: list[str]
    # The words and version numbers that tell one licence's name from another's.
    marks: list[str]
    longest_name: int


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
    names: Sequence[tuple[str, str]] = LICENSE_NAMES,
) -> DataFrame:
    """Per row of ``files``: ``doc_id``, ``path``, ``license``, ``similarity``, ``inherited`` and ``license_path``.

    A file's own licence is that of its weightiest passage with a cosine of at least ``threshold``; any grant goes
    before "all rights reserved", and ties go to the lower identifier. A file without one inherits from the licence
    file (LICENSE, COPYING and the like) of its nearest directory that has one. A licence file that fits no template
    is ``NOASSERTION`` and hides those above it. Of several in one directory the most similar counts.

    ``names`` count for the licences that have a template, in a window with the same distinguishing words and version.
    A name goes after a passage that matches as a whole, unless that passage lacks such a word of its template.

    Without any licence the last four columns are null. A null or empty text has no passage, and a null path no
    directory. Null ids and repeated rows are passed on, and no rows give no rows.
    """
    index = _build_template_index(files, templates, names, threshold)
    is_license_file = coalesce(col("path").rlike(_LICENSE_FILE_PATTERN), lit(False))
    steps = array_remove(
        split(regexp_replace("path", r"(?<![^/])[^/]*+\z", ""), "/"), ""
    )
    listed = files.select(
        row_key("path", "text").alias("key"),
        "path",
        steps.alias("directory"),
        is_license_file.alias("is_license_file"),
        _extract_candidate_passages(
            col("text"), is_license_file, index, threshold
        ).alias("passages"),
    )
    listed = materialize(listed, "license-passages")

    stated = listed.drop("passages").join(
        _match_file_licenses(listed, index, threshold), "key", "left"
    )
    unknown = when(col("is_license_file"), UNKNOWN)
    stated = materialize(
        stated.withColumn("license", coalesce("license", unknown)), "licenses"
    )

    def finding(inherited: bool) -> Column:
        return expr(
            f"struct(license, similarity, {inherited} AS inherited, path AS license_path)"
        )

    rank = struct(-coalesce("similarity", lit(0.0)), "path", "license")
    declared = (
        stated.where("is_license_file")
        .groupBy("directory")
        .agg(min_by(finding(True), rank).alias("above"))
    )
    found = when(col("license").isNotNull(), finding(False)).otherwise(col("above"))
    return (
        stated.join(
            _find_nearest_licensed_ancestor(
                stated.select("directory").distinct(), declared
            ),
            "directory",
            "left",
        )
        .select("key.doc_id", "path", found.alias("found"))
        .select("doc_id", "path", "found.*")
    )


def _find_nearest_licensed_ancestor(
    directories: DataFrame, declared: DataFrame
) -> DataFrame:
    """For each directory, ``above`` of the deepest declaring directory among itself and its ancestors."""
    ancestors = directories.selectExpr(
        "directory",
        "explode(transform(sequence(0, array_size(directory)), n -> slice(directory, 1, n))) AS ancestor",
    )
    offers = ancestors.join(
        materialize(declared.withColumnRenamed("directory", "ancestor"), "declared"),
        "ancestor",
    )
    deepest = offers.groupBy("directory").agg(
        max_by("above", size("ancestor")).alias("above")
    )
    return materialize(deepest, "inherited")


def _match_file_licenses(
    listed: DataFrame, index: _TemplateIndex, threshold: float
) -> DataFrame:
    passages = listed.select("key", inline("passages"))
    passages = passages.withColumn(
        "passage", unhex(md5(concat_ws(":", "is_name", "words")))
    )
    # A notice that many files share is scored once.
    words = split("words", " ")
    distinct = materialize(
        passages.drop("key").dropDuplicates(["passage"]), "license-wordings"
    )
    counts = (
        distinct.select("passage", explode(_unigrams_and_bigrams(words)).alias("term"))
        .groupBy("passage", "term")
        .count()
    )
    used = materialize_with_count(
        distinct.select(explode(words)).distinct(), "license-words"
    )
    weights = materialize_with_count(
        semi_join_keys(index.vocabulary, col("word"), *used), "license-weights"
    )
    cosines = (
        _add_tfidf_weights(
            counts, "passage", broadcast_if_small(*weights, _VOCABULARY_ROW_BYTES)
        )
        .join(broadcast(index.terms), "term")
        .select("passage", "norm", col("weight").alias("value"), inline("postings"))
        .groupBy("passage", "template")
        .agg(
            expr("round(sum(value * weight), 9) AS similarity"),
            expr("round(max(norm), 9) AS norm"),
        )
        .where(col("similarity") >= threshold)
    )
    marks = array_intersect(words, _array_literal(index.marks))
    marked = distinct.select(
        "passage", "is_name", marks.alias("marks"), size(words).alias("length")
    )
    complete = size(array_except("wanted", "marks")) == 0
    is_whole_name = (
        complete & (size("marks") == size("wanted")) & (col("length") >= size("words"))
    )
    rank = struct(
        (col("license") == ALL_RIGHTS_RESERVED).alias("reserved"),
        (~complete).alias("incomplete"),
        "is_name",
        (-F.round(col("similarity") * col("norm"), 5)).alias("lightness"),
        "license",
        "norm",
        "similarity",
    )
    closest = (
        cosines.join(marked, "passage")
        .join(broadcast(index.templates), ["template", "is_name"])
        .where(~col("is_name") | is_whole_name)
        .groupBy("passage")
        .agg(
            min_by(rank, struct(-col("similarity"), "license", ~complete)).alias(
                "match"
            )
        )
    )
    matches = passages.join(materialize(closest, "license-matches"), "passage")
    return (
        matches.groupBy("key")
        .agg(F.min("match").alias("match"))
        .select("key", "match.license", "match.similarity")
    )


def _extract_candidate_passages(
    text: Column, is_license_file: Column, index: _TemplateIndex, threshold: float
) -> Column:
    """Those passages and windows of a text that can reach the threshold, as ``words`` with spaces between."""
    cues = _array_literal(index.cues)
    name_cues = _array_literal(index.name_cues)

    def with_cue(parts: Column, cues: Column) -> Column:
        return F.filter(
            transform(array_distinct(parts), _words),
            lambda words: arrays_overlap(words, cues),
        )

    def tagged(worded: Column, is_name: bool) -> Column:
        joined = array_distinct(transform(worded, lambda words: array_join(words, " ")))
        return transform(
            joined,
            lambda words: struct(words.alias("words"), lit(is_name).alias("is_name")),
        )

    passages = concat(
        array(when(is_license_file, text)),
        *(split(text, pattern) for pattern in _PASSAGE_BREAK_PATTERNS),
    )
    sentences = transform(
        split(text, _SENTENCE_END_PATTERN),
        lambda sentence: regexp_replace(sentence, _NEGATION_PATTERN, " "),
    )
    unpadded = transform(
        with_cue(sentences, name_cues),
        lambda words: F.filter(words, lambda w: ~w.isin(*PADDING_WORDS)),
    )
    windows = flatten(
        transform(unpadded, lambda words: _extract_candidate_windows(words, index))
    )
    worded = F.filter(
        with_cue(passages, cues),
        lambda words: _cosine_upper_bound(words, index) >= threshold - 1e-6,
    )
    found = concat(tagged(worded, False), tagged(windows, True))
    return when(arrays_overlap(_words(text), array_union(cues, name_cues)), found)


def _cosine_upper_bound(words: Column, index: _TemplateIndex) -> Column:
    """A bound on the cosines of a passage with a cue: the share of its norm that the templates' words can make up."""
    known = map_from_arrays(
        _array_literal(index.known),
        _array_literal(map(str, index.known.values())).cast("array<double>"),
    )

    def squares(idfs: Column) -> Column:
        def with_pair(idf: Column, i: Column) -> Column:
            following = get(idfs, i + 1)
            return idf**2 + when(
                following.isNotNull(), greatest(idf, following) ** 2
            ).otherwise(0)

        return aggregate(
            array_compact(transform(idfs, with_pair)),
            lit(0.0),
            lambda total, x: total + x,
        )

    # A term that occurs n times has no more than 4 n / e times the squared weight of one occurrence.
    useful = (
        4
        / math.e
        * let(
            transform(words, lambda word: when(word.isin(*index.known), known[word])),
            squares,
        )
    )
    # Each rare word adds itself and, unless it is the last, a pair, and neither matches anything.
    rare = size(array_except(words, _array_literal([*index.known, *index.common])))
    return sqrt(useful / (useful + greatest(2 * rare - 1, lit(0)) * index.rare_idf**2))


def _extract_candidate_windows(words: Column, index: _TemplateIndex) -> Column:
    """Every run of words that holds a cue and a mark, and is at most one word longer than the longest name."""
    cues = _array_literal(index.name_cues)
    marks = _array_literal(index.marks)

    def around(place: Column) -> Column:
        def of_length(length: Column) -> Column:
            starts = sequence(greatest(place - length + 1, lit(1)), place)
            return transform(starts, lambda start: _slice_words(words, start, length))

        return flatten(
            transform(sequence(lit(1), lit(index.longest_name + 1)), of_length)
        )

    places = array_compact(
        transform(words, lambda word, i: when(array_contains(cues, word), i + 1))
    )
    return F.filter(
        flatten(transform(places, around)), lambda window: arrays_overlap(window, marks)
    )


def _slice_words(words: Column, start: Column, length: Column) -> Column:
    """Like ``slice``, which inside a lambda copies the whole array for every call."""
    return transform(
        sequence(start, least(start + length - 1, size(words))),
        lambda i: get(words, i - 1),
    )


def _array_literal(words: Iterable[str]) -> Column:
    return split(lit(" ".join(words)), " ")


def _words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)


def _unigrams_and_bigrams(words: Column) -> Column:
    def pairs(words: Column) -> Column:
        following = transform(
            words, lambda word, i: concat(word, lit(" "), get(words, i + 1))
        )
        return F.filter(following, lambda pair: pair.isNotNull())

    return let(words, lambda bound: concat(bound, pairs(bound)))


def _add_tfidf_weights(
    counts: DataFrame, owner: str, vocabulary: DataFrame
) -> DataFrame:
    """To the ``count`` of each ``term`` of an ``owner``, add the ``norm`` of its vector and the term's ``weight``."""
    for side, end in (("first", 1), ("last", -1)):
        counts = counts.withColumn(side, substring_index("term", " ", end))
        counts = counts.join(vocabulary.toDF(side, f"{side}_idf"), side)
    value = (1 + log("count")) * greatest("first_idf", "last_idf")
    norm = sqrt(F.sum(value * value).over(Window.partitionBy(owner)))
    return counts.withColumn("norm", norm).withColumn("weight", value / col("norm"))


def _build_vocabulary(files: DataFrame, worded: DataFrame, licenses: int) -> DataFrame:
    """Each ``word``, its ``idf`` and whether it ``is_known`` from a template.

    Every licence counts as one more file, so that a small scan has weights too.
    """
    in_files = files.select(explode(array_distinct(_words(col("text")))), lit(False))
    in_licenses = (
        worded.select("license", explode("words")).distinct().select("col", lit(True))
    )
    idf = 1 + log((1 + files.count() + licenses) / (1 + count("*")))
    by_word = in_files.union(in_licenses).toDF("word", "is_known").groupBy("word")
    return materialize(
        by_word.agg(idf.alias("idf"), F.max("is_known").alias("is_known")),
        "license-vocabulary",
    )


def _build_template_index(
    files: DataFrame,
    templates: Sequence[tuple[str, str]],
    names: Sequence[tuple[str, str]],
    threshold: float,
) -> _TemplateIndex:
    sought = {spdx for spdx, _ in templates}
    licenses, wordings = map(
        list, zip(*templates, *(name for name in names if name[0] in sought))
    )
    worded = files.sparkSession.range(len(wordings), numPartitions=1).select(
        col("id").alias("template"),
        lit(licenses)[col("id")].alias("license"),
        (col("id") >= len(templates)).alias("is_name"),
        _words(lit(wordings)[col("id")]).alias("words"),
    )
    vocabulary = _build_vocabulary(files, worded, len(sought))
    known = vocabulary.where("is_known").drop("is_known")
    common = vocabulary.orderBy("idf", "word").take(_COMMON_WORDS)
    rows = worded.select(
        "template",
        "is_name",
        explode(_unigrams_and_bigrams(col("words"))).alias("term"),
    )
    counts = rows.groupBy(*rows.columns).count()
    vectors = materialize(
        _add_tfidf_weights(counts, "template", broadcast(known)), "license-vectors"
    )

    cues = _select_prefix_filter_words(vectors, threshold).collect()
    name_words = [row.words for row in worded.where("is_name").collect()]
    marks = sorted(
        {word for words in name_words for word in words}.difference(FILLER_WORDS)
    )
    return _TemplateIndex(
        vocabulary=vocabulary.drop("is_known"),
        known=dict(known.collect()),
        common=[row.word for row in common],
        rare_idf=common[-1].idf,
        terms=vectors.groupBy("term").agg(
            expr("collect_list(struct(template, weight)) AS postings")
        ),
        templates=worded.withColumn(
            "wanted", array_intersect("words", _array_literal(marks))
        ),
        cues=sorted(cue.word for cue in cues if not cue.is_name),
        name_cues=sorted(cue.word for cue in cues if cue.is_name),
        marks=marks,
        longest_name=max(map(len, name_words), default=0),
    )


def _select_prefix_filter_words(vectors: DataFrame, threshold: float) -> DataFrame:
    """Each template's rarest words, as many as leave the terms without them too light to reach the threshold.

    By the Cauchy-Schwarz inequality, a cosine is at most the norm of the template's terms that a passage holds.
    """
    rarest = greatest(
        *(
            expr(f"struct({side}_idf AS idf, `{side}` AS word)")
            for side in ("first", "last")
        )
    )
    by_word = vectors.groupBy("template", "is_name", rarest.alias("cue")).agg(
        F.sum(F.pow("weight", 2)).alias("mass")
    )
    up_to_here = F.sum("mass").over(Window.partitionBy("template").orderBy("cue"))
    needed = by_word.withColumn("mass", up_to_here).where(
        sqrt("mass") >= threshold - 1e-6
    )
    return needed.select("is_name", "cue.word").distinct()
