"""End-to-end pipeline tests on a synthetic corpus seeded with known cases."""

from random import Random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from marketlens.llm.queries import read_tokenizer
from tests.comparing import to_sorted_rows
from tests.llm.corpus import documents, generate_text, with_conflicting_columns

JUNK = range(0, 40)
TOXIC = range(40, 80)
CLEAN = range(80, 240)
COPY, NEAR_COPY, QUOTING, LONG = range(240, 244)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = Random(0)
    path = tmp_path_factory.mktemp("corpus")
    benchmark_text = generate_text(rng, 30)
    texts = [generate_text(rng, 120).replace(" ", "### ") for _ in JUNK]
    # "blarg" is a placeholder for an insult.
    texts += [f"{generate_text(rng, 60)} blarg {generate_text(rng, 60)}" for _ in TOXIC]
    texts += [generate_text(rng, rng.randint(100, 400)) for _ in CLEAN]
    texts += [
        texts[100],
        f"{texts[101]} more",
        f"{generate_text(rng, 90)} {benchmark_text}",
    ]
    texts += [generate_text(rng, 50_000)]
    rows = [
        *enumerate(texts),
        (102, texts[102]),
        (None, generate_text(rng, 99)),
        (300, None),
        (301, ""),
    ]
    n_chars = F.length("text").cast("long")
    metadata = {
        "lang": F.lit(None).cast("string"),
        "source": F.lit("web"),
        "n_chars": n_chars,
    }
    documents(spark, rows).withColumns(metadata).write.parquet(
        f"{path}/documents.parquet"
    )
    documents(spark, [benchmark_text], "item_id").write.parquet(
        f"{path}/benchmark.parquet"
    )
    labels = [(n, int(n not in JUNK), int(n in TOXIC)) for n in range(0, 240, 2)]
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    labels_df.write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_drops_known_bad_documents_and_tokenizes_clean_ones(spark, folder):
    rows = to_sorted_rows(corpus_pipeline.run(spark, folder), "doc_id", "text", "ids")
    assert [doc_id for doc_id, text, _ in rows if text] == [None, *CLEAN, LONG]
    reference_tokenizer = SentencePieceProcessor(model_proto=read_tokenizer())
    assert all(ids == reference_tokenizer.encode(text or "") for _, text, ids in rows)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_input_and_preserves_columns(spark, folder, name, stage):
    docs = with_conflicting_columns(
        documents(spark, []), "score", "predicted", "component_id", "n_hit"
    )
    result = stage(spark, docs, folder)
    assert result.collect() == []
    added_columns = ["ids", "offsets", "n_tokens"] if name == "sentencepiece" else []
    assert result.columns == docs.columns + added_columns
