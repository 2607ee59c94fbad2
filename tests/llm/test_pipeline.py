"""Test all five pipeline stages end to end on a corpus with one test case per stage."""

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    COLUMNS,
    EDGE_CASE_ROWS,
    corpus,
    generate_text,
)

CLEAN_DOCS = [
    (n, generate_text(n, 80 + n), "en", "hot" if n % 4 else "rare") for n in range(200)
]
# Synthetic low-quality text, duplicates and a copied passage.
DIRTY_DOCS = [
    (300, generate_text(300).replace(" ", "$$$ "), "en", "hot"),
    (301, CLEAN_DOCS[1][1], "en", "hot"),
    (302, f"{generate_text(302)} < {CLEAN_DOCS[2][1]} >", "en", "hot"),
    (303, " ".join(CLEAN_DOCS[199][1].split()[:70]), "en", "hot"),
]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> list[list]:
    """Run the pipeline and return each stage's input rows, followed by the final output."""
    data_dir = tmp_path_factory.mktemp("corpus")
    stage_inputs = []
    corpus(spark, [*CLEAN_DOCS, *DIRTY_DOCS, *EDGE_CASE_ROWS]).write.parquet(
        f"{data_dir}/documents.parquet"
    )

    def capture_input(stage):
        def wrapper(spark, docs, sf_dir):
            assert docs.columns == [*COLUMNS, *CONFLICTING_COLUMNS]
            stage_inputs.append(docs.collect())
            return stage(spark, docs, sf_dir)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        stages = [
            (name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES
        ]
        patch.setattr(corpus_pipeline, "STAGES", stages)
        packed_df = corpus_pipeline.run(spark, str(data_dir))
    return [*stage_inputs, packed_df.collect()]


def test_each_filter_drops_only_expected_documents(results):
    ids = [{row.doc_id for row in rows} for rows in results]
    assert ids[0] - ids[1] == {300, 9001, 9002, 9003, 9004, 9005}
    assert ids[1] - ids[2] == {301} and len(results[1]) - len(results[2]) == 2
    assert ids[2] - ids[3] == {303}


def test_removes_copied_passage_and_preserves_other_text(results):
    (changed,) = set(results[3]) - set(results[2])
    assert changed.text == f"{generate_text(302)} <  >" and changed.n_chars == len(
        changed.text
    )


def test_mixture_is_subset_of_input_and_fully_packed(results, ids_of):
    assert set() < set(results[4]) < set(results[3])
    assert sum(row.length for row in results[5]) == sum(
        len(ids_of(r.text)) for r in results[4]
    )
