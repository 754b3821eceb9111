"""Configuration shared across jobs."""

from dataclasses import dataclass
from datetime import datetime

SEED = 42

# Dimensions of the vectors produced by the text encoder and the external recommendation model.
TEXT_DIM = 384
EMBEDDING_DIM = 64

# Text vectors are reduced to this dimension before being used as model input.
REDUCED_TEXT_DIM = 128

# Jobs report against these targets but do not fail when one is missed.
COVERAGE_TARGET = 0.70
POOL_RECALL_TARGET = 0.80
RANKER_GAIN_TARGET = (0.10, 0.30)

WeekRange = tuple[int, int]


@dataclass(frozen=True)
class Calendar:
    """Train, validation and test splits as inclusive ranges of ISO weeks.

    The validation period is split in two to prevent leakage: the ranker is trained on the first `label_weeks` weeks
    and evaluated on the rest.
    """

    year: int = 2020
    train: WeekRange = (11, 24)
    validation: WeekRange = (25, 30)
    label_weeks: int = 3
    test_weeks: int = 12

    def __post_init__(self) -> None:
        if (
            not self.train[0]
            <= self.train[1]
            < self.validation[0]
            <= self.validation[1]
        ):
            raise ValueError(
                f"Train weeks {self.train} must come before validation weeks {self.validation}"
            )

    @property
    def labels(self) -> WeekRange:
        """The weeks that provide the ranker's training labels."""
        return self.validation[0], self.validation[0] + self.label_weeks - 1

    @property
    def holdout(self) -> WeekRange:
        """The weeks held out for ranker evaluation."""
        return self.labels[1] + 1, self.validation[1]

    @property
    def test(self) -> WeekRange:
        """The weeks for which final recommendations are generated."""
        return self.validation[1] + 1, self.validation[1] + self.test_weeks

    @property
    def validation_start(self) -> datetime:
        return self.start_of(self.validation[0])

    @property
    def test_start(self) -> datetime:
        return self.start_of(self.validation[1] + 1)

    def start_of(self, week: int) -> datetime:
        """Return Monday 00:00 of the given ISO week."""
        return datetime.fromisocalendar(self.year, week, 1)


@dataclass(frozen=True)
class RerankingConfig:
    """Settings for reranking candidates: a freshness boost, followed by diversification under a genre quota.

    `similarity_weights` holds the weights of text, genres and people in the similarity between two shows.
    """

    list_length: int = 5
    relevance_weight: float = 0.7
    max_per_genre: int | None = 3
    boost: float = 0.1
    boost_decay_days: float = 3.0
    similarity_weights: tuple[float, float, float] = (1.0, 1.0, 1.0)
