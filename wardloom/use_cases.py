"""Configuration for the five use cases, which all share the same pipeline."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from wardloom import schemas
from wardloom.functions.labels import binarize_label, map_label
from wardloom.operators.fitting import ConstantCriterion, RecipeRules

# Sentinel label for "not yet reviewed" in the binary and detection use cases.
UNREVIEWED = 2

# Network flow attack categories, ordered by class index.
ATTACK_CATEGORIES = (
    "Analysis",
    "Backdoor",
    "DoS",
    "Exploits",
    "Fuzzers",
    "Generic",
    "Normal",
    "Reconnaissance",
    "Shellcode",
    "Worms",
)


@dataclass(frozen=True)
class PromotionGate:
    """Promotion criteria: the model with the best `metric` is promoted if it scores at least `floor`."""

    metric: str = "accuracy"
    floor: float = 0.85
    newest_version_only: bool = True


@dataclass(frozen=True)
class RetrainingThresholds:
    """Thresholds for reviewed and incorrect prediction counts. Reaching either one triggers retraining."""

    reviewed: int = 10
    wrong: int = 3


@dataclass(frozen=True, kw_only=True)
class UseCase:
    """Retraining thresholds and model promotion criteria for a use case."""

    name: str
    serving_suffix: str | None = None
    gate: PromotionGate = PromotionGate()
    feedback: RetrainingThresholds = RetrainingThresholds()


@dataclass(frozen=True, kw_only=True)
class TabularUseCase(UseCase):
    """A use case whose records have numeric and string columns.

    `record` lists all raw columns and `features` those available as model inputs. `to_label` maps the
    raw `target` column to a class index, which messages store under `label_key`.
    """

    record: schemas.Columns
    features: schemas.Columns
    target: str
    to_label: Callable[[Column], Column]
    label_key: str = "outcome"
    n_classes: int = 2
    rules: RecipeRules
    candidates: tuple[str, ...]

    @property
    def payload_columns(self) -> dict[str, str]:
        """The raw columns that the feature store keeps: all but the target."""
        return {
            name: sql_type
            for name, sql_type in self.record.items()
            if name != self.target
        }

    def label(self) -> Column:
        """Return the class index of a raw record, or null if its target value is unrecognized."""
        return self.to_label(col(schemas.quoted(self.target)))


INTRUSION = TabularUseCase(
    name="intrusion",
    serving_suffix="id",
    record=schemas.CONNECTION_RECORD,
    features=schemas.CONNECTION_FEATURES,
    target="outcome",
    to_label=partial(binarize_label, negative="normal."),
    rules=RecipeRules(constant=ConstantCriterion.PREPARED_VALUES, min_label_r=0.05),
    candidates=("lrc", "rfc", "dtc"),
)

# Class 1 is benign here, and class 0 is malware.
MALWARE = TabularUseCase(
    name="malware",
    serving_suffix="md",
    record=schemas.EXECUTABLE_RECORD,
    features=schemas.EXECUTABLE_FEATURES,
    target="legitimate",
    to_label=partial(map_label, classes=(0, 1)),
    label_key="legitimate",
    rules=RecipeRules(
        box_cox=True,
        drop_text=True,
        constant=ConstantCriterion.PREPARED_VALUES,
        max_pair_r=0.6,
        drop_incomplete_rows=True,
    ),
    candidates=("lrc", "rfc", "dtc", "svc", "gbc", "gnb", "ann"),
)

PHISHING = TabularUseCase(
    name="phishing",
    serving_suffix="phd",
    record=schemas.URL_SCAN_RECORD,
    features=schemas.URL_SCAN_FEATURES,
    target="status",
    to_label=partial(map_label, classes=("legitimate", "phishing")),
    label_key="status",
    rules=RecipeRules(
        drop_text=True, constant=ConstantCriterion.RAW_VALUES, min_label_r=0.1
    ),
    candidates=("lrc", "rfc", "dtc", "svc", "gbc", "gnb", "ann"),
)

MULTICLASS = TabularUseCase(
    name="multiclass",
    serving_suffix="cyd",
    record=schemas.FLOW_RECORD,
    features=schemas.FLOW_FEATURES,
    target="attack_cat",
    to_label=partial(map_label, classes=ATTACK_CATEGORIES),
    n_classes=len(ATTACK_CATEGORIES),
    rules=RecipeRules(
        box_cox=True, constant=ConstantCriterion.RAW_VALUES, min_label_r=0.05
    ),
    candidates=("rfc", "dtc", "knn", "sgd"),
)

DETECTION = UseCase(
    name="detection",
    gate=PromotionGate(metric="map50", floor=0.15, newest_version_only=False),
    feedback=RetrainingThresholds(reviewed=4),
)

BINARY_USE_CASES = (INTRUSION, MALWARE, PHISHING)
TABULAR_USE_CASES = (*BINARY_USE_CASES, MULTICLASS)
USE_CASES = (*TABULAR_USE_CASES, DETECTION)


def lookup_by_use_case[U: UseCase](
    use_cases: Iterable[U], get_value: Callable[[U], Any], default: Any = None
) -> Column:
    """Build an expression that selects a value or column based on each row's `use_case`."""
    branches = (
        when(col("use_case") == use_case.name, get_value(use_case))
        for use_case in use_cases
    )
    return coalesce(*branches, lit(default))


def is_binary_use_case() -> Column:
    """Return whether a row belongs to a built-in use case with only classes 0 and 1, including detection."""
    return col("use_case").isin(
        [use_case.name for use_case in (*BINARY_USE_CASES, DETECTION)]
    )


def get_confirmed_label() -> Column:
    """Return a feature store row's label, or null if unlabeled. In non-binary use cases, 2 is a regular class."""
    return when((col("outcome") != UNREVIEWED) | ~is_binary_use_case(), col("outcome"))


def get_retraining_thresholds(
    use_cases: Sequence[UseCase] = USE_CASES,
) -> tuple[Column, Column]:
    """Return each row's thresholds for reviewed and incorrect predictions. Unlisted use cases get the defaults."""
    defaults = RetrainingThresholds()
    return (
        lookup_by_use_case(
            use_cases, lambda use_case: use_case.feedback.reviewed, defaults.reviewed
        ),
        lookup_by_use_case(
            use_cases, lambda use_case: use_case.feedback.wrong, defaults.wrong
        ),
    )
