from collections import Counter

import pytest

import corpus_pipeline
from ebbline.errors import InvalidInputError
from ebbline.llm import bpe
from ebbline.llm.corpus import load_bpe_ranks
from ebbline.session import spool
from ebbline.sources.files import Location
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    write_corpus,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows


def test_tokenized_output_reflects_every_stage(spark, tmp_path):
    clean_texts = [generate_text(n, 120) for n in range(60)]
    # This password is synthetic test data.
    clean_texts[7] += " password=k7Qz2m9Vp"
    low_quality_texts = [
        generate_text(n, 120).replace(" ", "### ") for n in range(60, 90)
    ]
    texts = [
        *clean_texts,
        *low_quality_texts,
        clean_texts[0],
        replace_random_words(clean_texts[1], 1, 0),
        "too short",
        "again " * 50,
        None,
    ]
    documents = [
        (n, text, "en", "abbb"[n % 4], len(text or "")) for n, text in enumerate(texts)
    ]
    labels = [(n, int(n < 60)) for n in range(0, 90, 2)]

    result = corpus_pipeline.run(spark, write_corpus(tmp_path, documents, labels))
    rows = bpe.decode(result, load_bpe_ranks()).collect()
    doc_counts = Counter(row.doc_id for row in rows)
    assert set(doc_counts) == set(range(60)) and all(
        doc_counts[n] == 2 for n in range(0, 60, 4)
    )
    assert len(rows) in (89, 90) and all(row.decodes_to_text for row in rows)
    redacted_texts = [text.replace("k7Qz2m9Vp", "[REDACTED]") for text in clean_texts]
    assert all(row.decoded.decode() == redacted_texts[row.doc_id] for row in rows)


def test_intermediate_files_are_deleted_before_next_stage(spark, tmp_path, monkeypatch):
    locations, exists_by_stage = [], []

    def copy_stage(spark, docs, sf_dir):
        exists_by_stage.append([location.exists() for location in locations])
        spooled = spool(docs)
        locations.extend(Location(spark, df.inputFiles()[0]) for df in (docs, spooled))
        return spooled

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("copy", copy_stage)] * 3)
    documents = [(1, "text", "en", "web", 4)]
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, write_corpus(tmp_path, documents))
        )
        == documents
    )
    assert exists_by_stage == [[], [True, False], [True, False, False, False]]
    assert [location.exists() for location in locations] == [True] + [False] * 5


def test_rejects_existing_output_path_before_running_stages(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("never", lambda *_: pytest.fail("It ran"))]
    )
    with pytest.raises(InvalidInputError, match="already exists"):
        corpus_pipeline.run(spark, write_corpus(tmp_path, []), str(tmp_path))


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_preserves_columns(
    spark, tmp_path, name, stage, rows
):
    docs = add_conflicting_columns(
        create_df(
            spark, [(i, text, None, None, None) for i, text in rows], DOCUMENTS_SCHEMA
        )
    )
    result = stage(spark, docs, write_corpus(tmp_path, []))
    result_rows = result.collect()
    assert bool(result_rows) == bool(rows)
    if name == corpus_pipeline.STAGES[-1][0]:
        assert [row.decodes_to_text for row in result_rows] == [True] * len(rows)
    else:
        assert result.dtypes == docs.dtypes and set(result_rows) <= set(docs.collect())
