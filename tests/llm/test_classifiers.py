"""The quality and toxicity classifiers. The junk and the insults here are made up for the tests."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldops.llm.block_max import BlockMaxIndex
from fieldops.llm.examples import held_out, sample_labelled_examples
from fieldops.llm.quality import (
    Discriminant,
    drop_low_quality,
    fit_quality,
    quality_scores,
    score_quality,
)
from fieldops.llm.tables import LABELS_SCHEMA, read_documents, read_labels
from fieldops.llm.toxicity import fit_toxicity, score_toxicity, toxicity_scores
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    random_prose,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, load_table, collect_sorted_rows


@pytest.fixture(scope="module")
def planted(spark):
    """Every fifth document shouts, and every fourth holds an insult."""
    texts = [
        random_prose(key, 60) + (" blorfing" if key % 4 == 0 else "")
        for key in range(200)
    ]
    docs = [
        (key, text if key % 5 else text.upper().replace(" ", "!! "))
        for key, text in enumerate(texts)
    ]
    labels = [(key, int(key % 5 > 0), int(key % 4 == 0)) for key in range(200)]
    odd_labels = [(None, 1, 1), (7, None, None), (900, 1, 0), labels[0]]
    return with_conflicting_columns(table(spark, [*docs, (900, None), docs[1]])), table(
        spark, labels + odd_labels, LABELS_SCHEMA
    )


def test_copies_count_as_one_example_and_the_sample_is_bounded(spark):
    rows = [
        *((key, f"{random_prose(0, 400)} {key}") for key in range(30)),
        *((key, random_prose(key, 50)) for key in range(30, 50)),
    ]
    docs = table(spark, rows)
    labels = table(spark, [(key, 1, 0) for key in range(50)], LABELS_SCHEMA)
    assert sample_labelled_examples(docs, labels, "quality").count() == 21
    assert (
        0
        < sample_labelled_examples(docs, labels, "quality", max_examples=5).count()
        <= 5
    )


def test_the_discriminant_gives_the_gaussian_posterior():
    rng = np.random.default_rng(0)
    labels = (np.arange(300) < 200).astype(int)
    points = rng.normal(size=(300, 3)) @ rng.normal(size=(3, 3)) * (2 - labels[:, None])

    def weighted_density(members):
        covariance = np.cov(members.T, bias=True)
        centred = points - members.mean(axis=0)
        exponents = np.einsum(
            "ij,jk,ik->i", centred, np.linalg.inv(covariance), centred
        )
        return (
            (len(members) + 1)
            * np.exp(-exponents / 2)
            / np.sqrt(np.linalg.det(covariance))
        )

    bad, good = (weighted_density(points[labels == label]) for label in (0, 1))
    assert np.allclose(
        Discriminant.fit(points, labels, 0, 0).scores(points), good / (good + bad)
    )


def test_shrinkage_copes_with_one_example_per_class_or_one_class():
    points = np.array([[0.0, 1, 1], [3, 1, 1]])
    assert Discriminant.tune(points, np.array([0, 1])).scores(
        points
    ).round().tolist() == [0, 1]
    assert np.allclose(Discriminant.tune(points, np.array([1, 1])).scores(points), 0.75)


@pytest.mark.parametrize("k", [1, 7, 900])
def test_block_max_search_equals_a_full_scan(k):
    rng = np.random.default_rng(k)
    # Whole weights make ties common.
    matrix = rng.integers(1, 4, (600, 20)) * (rng.random((600, 20)) < 0.15)
    index = BlockMaxIndex(
        *np.nonzero(matrix), matrix[matrix > 0].astype(float), block_rows=4
    )
    for query in matrix[:60]:
        scores = matrix @ query
        expected = [
            row for row in np.argsort(-scores, kind="stable")[:k] if scores[row] > 0
        ]
        rows, found = index.nearest(np.flatnonzero(query), query[query > 0], k)
        assert rows.tolist() == expected and found.tolist() == scores[expected].tolist()


def test_quality_of_odd_rows(spark, planted):
    model = fit_quality(*planted)
    docs = with_conflicting_columns(
        table(
            spark,
            [
                *enumerate(EDGE_CASE_TEXTS),
                *[(None, random_prose(999, 60))] * 2,
                (20, "BUY!! NOW!! " * 30),
            ],
        )
    )
    scored = score_quality(docs, model).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    assert scored[0].score == scored[1].score
    assert [row.predicted for row in scored[-3:]] == [1, 1, 0]
    kept = [(row.doc_id, row.score) for row in drop_low_quality(docs, model).collect()]
    assert kept == [(row.doc_id, "extra") for row in scored if row.predicted]


def test_toxicity_of_odd_rows_comes_with_evidence(spark, planted):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, f"{EDGE_CASE_TEXTS[-2]} Blorfed!")] * 2,
    ]
    *clean, toxic, repeated = score_toxicity(
        with_conflicting_columns(table(spark, rows)), fit_toxicity(*planted, k=5)
    ).collect()
    assert all(
        row.score < 0.1 and row.evidence == [] and row.verdict == "extra"
        for row in clean
    )
    assert (
        toxic == repeated
        and toxic.predicted == 1
        and sorted(toxic.terms) == ["blor*", "blorf*"]
    )
    # The examples have the word and its four stems, and this text shares two of those five equally rare terms.
    evidence = [(each.doc_id % 4, each.label, each.cosine) for each in toxic.evidence]
    assert evidence == [(0, 1, pytest.approx((2 / 5) ** 0.5))] * 5


def test_a_rare_insult_is_kept_beside_thousands_of_common_ones(spark):
    # These 1,296 insults are made up for the test. With their stems they are 6,480 terms.
    common = [
        "".join(letters) + "ozzy" for letters in itertools.product("gkpqvx", repeat=4)
    ]
    toxic = [
        " ".join(random.Random(key).sample(common, len(common))) for key in range(40)
    ]
    toxic += [f"{random_prose(key, 60)} blorfing" for key in range(20)]
    texts = [*toxic, *(random_prose(key, 60) for key in range(100, 240))]
    labels = [(key, 1, int(key < len(toxic))) for key in range(len(texts))]
    model = fit_toxicity(
        table(spark, enumerate(texts)), table(spark, labels, LABELS_SCHEMA)
    )
    (rare,) = score_toxicity(table(spark, [(1, "Blorfing!")]), model).collect()
    assert (
        rare.predicted == 1
        and "blorfing" in rare.terms
        and {each.label for each in rare.evidence} == {1}
    )
    assert model.neighbours.selected.sum() == 5 * (len(common) + 1)


@pytest.mark.parametrize(
    ("fit", "score"), [(fit_quality, score_quality), (fit_toxicity, score_toxicity)]
)
def test_without_examples_every_score_is_a_half(spark, fit, score):
    model = fit(table(spark, []), table(spark, [], LABELS_SCHEMA))
    assert collect_sorted_rows(
        score(table(spark, [(1, "some text")]), model).select(F.round("score", 9))
    ) == [(0.5,)]
    assert score(table(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("job", "label", "least_f1"),
    [(quality_scores, "quality", 0.97), (toxicity_scores, "toxic", 0.8)],
)
def test_held_out_labels_are_predicted_without_being_used(
    spark, medium_dir, tmp_path, job, label, least_f1
):
    scored = (
        job(spark, medium_dir)
        .select("doc_id", "held_out", "score", "predicted")
        .toArrow()
    )
    test = (
        scored.to_pandas()
        .merge(load_table(medium_dir, "labels").to_pandas())
        .query("held_out")
    )
    assert (
        2 * (test.predicted & test[label]).sum() / (test.predicted + test[label]).sum()
        >= least_f1
    )

    flipped = read_labels(spark, medium_dir).withColumn(
        label, F.abs(F.col(label) - held_out().cast("int"))
    )
    flipped.write.parquet(str(tmp_path / "labels.parquet"))
    anonymous = read_documents(spark, medium_dir).withColumns(
        {"lang": F.lit(""), "source": F.lit("")}
    )
    anonymous.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(job(spark, str(tmp_path)).select(*scored.column_names), scored)
