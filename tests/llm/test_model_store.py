"""Tests that a model produces the same scores after being saved and reloaded."""

import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpus import make_documents_df
from tokenwharf.llm.model_store import load_model, save_model
from tokenwharf.llm.pseudo_likelihood import (
    MaskedModel,
    score_pseudo_likelihood,
    train_masked_model,
)
from tokenwharf.llm.quality import QualityModel, score_quality, train_quality_model


def test_models_round_trip_and_loading_wrong_type_fails(spark, tmp_path):
    docs_df = make_documents_df(spark, enumerate(["Plain words.", "### $$$"] * 4))
    labels_df = docs_df.selectExpr("doc_id", "1 - doc_id % 2 AS quality")
    models = [train_quality_model(docs_df, labels_df), train_masked_model(docs_df)]
    for model, score_fn in zip(models, [score_quality, score_pseudo_likelihood]):
        model_dir = str(tmp_path / type(model).__name__)
        save_model(spark, model, model_dir)
        assert_same_rows(
            score_fn(docs_df, load_model(spark, type(model), model_dir)),
            score_fn(docs_df, model),
        )
        with pytest.raises(FileExistsError):
            save_model(spark, model, model_dir)
    with pytest.raises(FileNotFoundError):
        load_model(spark, QualityModel, str(tmp_path / MaskedModel.__name__))
