"""A credit default model bundled with its preprocessing."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from lendgauge.errors import MissingInputError
from lendgauge.models.documented import DocumentedEncoding
from lendgauge.models.inputs import INPUTS_COLUMN, ModelInput, NamedInputs
from lendgauge.models.logistic import Logistic
from lendgauge.models.preprocessing import Preprocessing
from lendgauge.models.spark_trees import ArrayBooster, Booster, Forest, JoinedForest
from lendgauge.models.trees import BoostedTrees
from lendgauge.sources.store import Store

Predictor = Logistic | Forest | JoinedForest | Booster | ArrayBooster | BoostedTrees

FAMILIES = {
    predictor.family: predictor
    for predictor in (Logistic, Forest, Booster, BoostedTrees)
}
_ENCODERS = {
    encoder.__name__: encoder for encoder in (Preprocessing, DocumentedEncoding)
}


class RiskModel(NamedTuple):
    """Scores and explains cleaned, feature-engineered records row by row, without a shuffle."""

    encoder: Preprocessing | DocumentedEncoding | NamedInputs
    predictor: Predictor

    @property
    def inputs(self) -> list[ModelInput]:
        """The model inputs, in the same order as the `contributions` array."""
        return self.encoder.inputs

    def supplied_by(self, df: DataFrame) -> list[str]:
        """Return the columns of `df` that the encoder does not recompute."""
        derived_features = (
            self.encoder.rebuilt if isinstance(self.encoder, NamedInputs) else ()
        )
        return [name for name in df.columns if name not in derived_features]

    def score(self, df: DataFrame) -> DataFrame:
        """Add the probability of default, plus the `margin` if the model produces log-odds."""
        return self.predictor.predict(self.encoder.encode(df)).drop(INPUTS_COLUMN)

    def explain(self, df: DataFrame) -> DataFrame:
        """Add the score, the array of additive `contributions` and their `base_value`."""
        return self.predictor.predict(
            self.predictor.explain(self.encoder.encode(df))
        ).drop(INPUTS_COLUMN)

    def save(self, store: Store) -> None:
        """Save a model trained by this package. The metadata is written last and acts as a completion marker."""
        self.encoder.save(store)
        self.predictor.save(store)
        metadata = {
            "family": self.predictor.family,
            "encoder": type(self.encoder).__name__,
        }
        store.write_json("model", {**metadata, "features": self.encoder.features})

    @classmethod
    def load(cls, store: Store) -> "RiskModel":
        """Load a saved model, which reproduces the original model's scores exactly."""
        if (metadata := store.find_json("model")) is None:
            raise MissingInputError(f"There is no saved model in {store.path()}.")
        return cls(
            _ENCODERS[metadata["encoder"]].load(store),
            FAMILIES[metadata["family"]].load(store),
        )
