import json

import pytest

from tests.support import make_df, collect_sorted_tuples
from wardloom.operators import fitting, recipes
from wardloom.operators.fitting import ConstantCriterion, RecipeRules, fit_recipe
from wardloom.operators.recipes import Recipe


@pytest.fixture
def chain(spark):
    """Return a DataFrame where b correlates with both a and c (r = 0.71), while a and c are uncorrelated."""
    rows = [(1, 2, 1, 1), (1, 0, -1, 1), (-1, 0, 1, 0), (-1, -2, -1, 0)]
    return make_df(spark, "a int, b int, c int, label int", rows)


def test_z_scores_use_sample_stddev_and_skip_missing_values(spark):
    df = make_df(
        spark,
        "n int, x double, label int",
        [(1, 1, 0), (2, 2, 0), (3, 3, 1), (4, None, 1)],
    )
    prepared_df = fit_recipe(df, ["x"], RecipeRules()).prepare(df)
    assert collect_sorted_tuples(prepared_df, "n", "inputs") == [
        (1, [-1]),
        (2, [0]),
        (3, [1]),
        (4, [None]),
    ]


@pytest.mark.parametrize("lookup", ["literal", "joined", "stored"])
def test_new_batch_is_encoded_with_fitted_category_codes(spark, monkeypatch, lookup):
    if lookup == "joined":
        monkeypatch.setattr(recipes, "INLINE_CATEGORIES", 1)
    if lookup == "stored":
        monkeypatch.setattr(fitting, "LISTED_CATEGORIES", 2)
        monkeypatch.setattr(recipes, "FREQUENT_CATEGORIES", 1)
    train_rows = [
        ("udp", "${x}", 0),
        ("tcp", "Z'", 1),
        ("icmp", "é", 0),
        ("tcp", None, 1),
    ]
    fitted = fit_recipe(
        make_df(spark, "p string, q string, label int", train_rows),
        ["p", "q"],
        RecipeRules(),
    ).recipe
    assert all(
        bool(factor.code_table) == (lookup == "stored") for factor in fitted.factors
    )
    recipe = Recipe.from_dicts(json.loads(json.dumps(fitted.to_dicts())))
    batch_df = make_df(
        spark,
        "n int, p string, q string",
        [(1, "udp", "${x}"), (2, "sctp", "é"), (3, None, "Z'")],
    )
    encoded_df = recipe.apply(batch_df)
    assert encoded_df.columns == [*batch_df.columns, "inputs"]
    assert collect_sorted_tuples(encoded_df, "n", "inputs") == [
        (1, [2, 0]),
        (2, [3, 2]),
        (3, [3, 1]),
    ]


@pytest.mark.parametrize(
    ("rule", "kept"),
    [
        (ConstantCriterion.RAW_VALUES, ["gappy", "negative"]),
        (ConstantCriterion.PREPARED_VALUES, []),
    ],
)
def test_constant_features_are_detected_from_raw_or_prepared_values(spark, rule, kept):
    rows = [(5, None, 5, -1, 0), (5, None, 5, -2, 1), (5, None, None, -3, 1)]
    df = make_df(spark, "same int, gone int, gappy int, negative int, label int", rows)
    recipe = fit_recipe(
        df, df.columns[:-1], RecipeRules(box_cox=True, constant=rule)
    ).recipe
    assert recipe.input_names == kept
    assert recipe.without_flat_inputs().input_names == []


def test_weakly_correlated_features_are_dropped_with_reason(chain):
    fit = fit_recipe(chain, ["a", "b", "c"], RecipeRules(min_label_r=0.1))
    assert (fit.recipe.input_names, fit.dropped) == (["a", "b"], {"c": "weak"})


@pytest.mark.parametrize(("undefined_is_weak", "kept"), [(False, ["a"]), (True, [])])
def test_undefined_correlation_drops_feature_only_when_configured(
    chain, undefined_is_weak, kept
):
    rules = RecipeRules(min_label_r=0.1, undefined_r_is_weak=undefined_is_weak)
    assert fit_recipe(chain.where("label = 1"), ["a"], rules).recipe.input_names == kept


@pytest.mark.parametrize(("order", "kept"), [("abc", "c"), ("bac", "ac"), ("acb", "b")])
def test_column_order_determines_which_collinear_feature_is_kept(chain, order, kept):
    assert fit_recipe(
        chain, list(order), RecipeRules(max_pair_r=0.6)
    ).recipe.input_names == list(kept)


def test_rows_are_dropped_only_for_missing_values_in_selected_features(spark):
    df = make_df(
        spark,
        "n int, a int, b int, label int",
        [(1, 1, 1, 0), (2, 4, 4, 1), (3, -1, 9, 0), (4, 9, -1, 1)],
    )
    fit = fit_recipe(
        df,
        ["a", "b"],
        RecipeRules(box_cox=True, max_pair_r=0.6, drop_incomplete_rows=True),
    )
    assert collect_sorted_tuples(fit.prepare(df), "n", "inputs") == [
        (1, [-1]),
        (2, [0]),
        (3, [1]),
    ]
