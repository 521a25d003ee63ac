"""The corpus pipeline on a small made-up corpus: what each stage decides, and going on after a stop."""

import pytest

import corpus_pipeline
from basketry.llm import piece_encoding


def _text(i):
    return " ".join(f"w{(i * 31 + k * (i % 7 + 1)) % 997}" for k in range(60))


ITEM = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
DOCS = [
    *[(i, _text(i), 1) for i in range(30)],
    *[(100 + i, " ".join(f"{w}&&" for w in _text(500 + i).split()), 0) for i in range(20)],
    (200, _text(3), None), (201, _text(4).replace("w", "w", 1) + " more", None), (3, _text(3), None),
    (202, f"{_text(900)} {ITEM} {_text(901)}", None), (203, f"{_text(902)} mail a.b@example.com", None),
    (204, None, None), (205, "", None), (None, _text(903), None), (None, _text(904), None), (206, " ".join(f"w{k}" for k in range(30_000)), None),
]


def _write(spark, folder, docs):
    rows = spark.createDataFrame(docs, "doc_id long, text string, quality int")
    rows.selectExpr("doc_id", "text", "'en' AS `lang.code`", "'x' AS node", "0 AS quality").write.parquet(f"{folder}/documents.parquet")
    rows.where("quality IS NOT NULL").select("doc_id", "quality").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_stages_decide_and_a_stopped_run_goes_on(spark, tmp_path, monkeypatch):
    folder = _write(spark, tmp_path / "in", DOCS)
    calls = []

    def watched(name, stage, fails=()):
        def run(*args):
            calls.append(name)
            if name in fails:
                raise KeyboardInterrupt
            return stage(*args)

        return name, run

    stages = corpus_pipeline.STAGES
    names = [name for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(*s, fails=names[3:4]) for s in stages])
    with pytest.raises(KeyboardInterrupt):
        corpus_pipeline.run(spark, folder)
    assert calls == names[:4]
    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(*s) for s in stages])
    found = corpus_pipeline.run(spark, folder).collect()
    assert calls == names[:4] + names[3:]

    ids = sorted((r.doc_id for r in found), key=lambda i: (i is None, i))
    assert ids == [*range(30), 203, 206, None, None]
    library = piece_encoding.PieceEncoder(piece_encoding.model_path()).vocabulary.processor
    assert "a.b@example.com" not in library.decode(next(list(r.piece_ids) for r in found if r.doc_id == 203))
    calls.clear()
    assert corpus_pipeline.run(spark, folder).count() == len(found) and calls == names  # a complete run isn't reused


def test_no_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, _write(spark, tmp_path / "in", [])).count() == 0
