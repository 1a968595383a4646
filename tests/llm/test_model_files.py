"""Test that saved models round-trip exactly and let jobs skip training."""

import numpy as np
import pytest

from stashlens.llm import queries
from stashlens.llm.factorisation import FactorisationMachine
from stashlens.llm.model_files import load_model, save_model
from stashlens.llm.quality import QualityModel
from stashlens.llm.token_counts import ProvedVocabulary
from stashlens.sources.literals import from_rows
from tests.llm.support import make_corpus, insulting, prose
from tests.support import in_any_order


def test_vocabulary_round_trips_and_is_never_overwritten(spark, tmp_path):
    path = f"{tmp_path}/vocabulary.json"
    vocabulary = ProvedVocabulary(bytes(range(256)), frozenset({b" a", b" \xc3"}))
    save_model(spark, path, vocabulary)
    with pytest.raises(FileExistsError):
        save_model(spark, path, ProvedVocabulary(b""))
    assert load_model(spark, path, ProvedVocabulary) == vocabulary
    with pytest.raises(ValueError, match="holds no QualityModel"):
        load_model(spark, path, QualityModel)


def test_round_trip_preserves_array_shape_and_bytes(spark, tmp_path):
    saved = np.random.RandomState(0).normal(size=(50, 5)).astype(np.float32)
    save_model(spark, f"{tmp_path}/machine.json", FactorisationMachine(saved))
    loaded = load_model(
        spark, f"{tmp_path}/machine.json", FactorisationMachine
    ).parameters
    assert (loaded.shape, loaded.tobytes()) == (saved.shape, saved.tobytes())


@pytest.mark.parametrize(
    "job", [queries.run_toxicity_scores, queries.run_quality_scores]
)
def test_saved_classifier_scores_unlabelled_corpus(spark, tmp_path, job):
    docs = make_corpus(
        spark, [(n, (insulting if n % 2 else prose)(n, 40)) for n in range(60)]
    )
    for name in ("labelled", "unlabelled"):
        docs.write.parquet(f"{tmp_path}/{name}/documents.parquet")
    labels = [(n, n % 2, 1 - n % 2) for n in range(60)]
    labels = from_rows(spark, labels, "doc_id long, toxic int, quality int")
    labels.write.parquet(f"{tmp_path}/labelled/labels.parquet")
    trained, reloaded = (
        in_any_order(
            job(spark, f"{tmp_path}/{name}", model_file=f"{tmp_path}/model.json")
        )
        for name in ("labelled", "unlabelled")
    )
    assert trained == reloaded and {predicted for *_, predicted in reloaded} == {0, 1}
