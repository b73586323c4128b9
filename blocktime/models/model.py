"""Common model representation: categorical embeddings and numeric features feed dense layers."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np

from blocktime.domain import NUMERIC_FEATURES
from blocktime.functions.categories import CATEGORICAL_FEATURES, CategoricalFeature

# Hidden ReLU layer sizes for each kind of network.
HIDDEN_LAYERS = {"simple": (), "deep": (64, 8)}

EMBEDDING_SIZE = 3


@dataclass(frozen=True, eq=False)
class Model:
    """Predicts the probability that a flight arrives on time.

    The input is each categorical feature's embedding (zeros for an unknown code), followed by the
    unscaled numeric features in ``numbers``. Each layer is a ``(kernel, bias)`` pair, where
    ``kernel[i][j]`` is the weight from input i to unit j. Hidden layers use ReLU and the output
    unit uses a sigmoid. Logistic regression is the special case of one layer and no categories.
    """

    kind: str
    numbers: tuple[str, ...]
    layers: tuple[tuple[np.ndarray, np.ndarray], ...]
    categories: tuple[CategoricalFeature, ...] = ()
    vectors: tuple[np.ndarray, ...] = ()

    def __post_init__(self) -> None:
        width = len(self.numbers)
        for category, table in zip(self.categories, self.vectors, strict=True):
            if table.ndim != 2 or len(table) != category.size:
                raise ValueError(
                    f"{category.name} needs {category.size} vectors, but has shape {table.shape}"
                )
            width += table.shape[1]
        for layer_number, (kernel, bias) in enumerate(self.layers, start=1):
            if bias.ndim != 1 or kernel.shape != (width, len(bias)):
                raise ValueError(
                    f"layer {layer_number} gets {width} inputs, but has a kernel of shape"
                    f" {kernel.shape} and a bias of shape {bias.shape}"
                )
            width = len(bias)
        if not self.layers or width != 1:
            raise ValueError("the last layer must have exactly one unit")
        if not np.isfinite(self.parameters()).all():
            raise ValueError("every weight must be finite")

    def parameters(self) -> np.ndarray:
        """Return a copy of all weights as one flat array."""
        return np.concatenate([array.ravel() for array in self._arrays()])

    def with_parameters(self, flat_params: np.ndarray) -> "Model":
        """Return a model with the same architecture whose weights are views of ``flat_params``."""
        arrays = self._arrays()
        chunks = np.split(flat_params, np.cumsum([array.size for array in arrays])[:-1])
        views = [chunk.reshape(array.shape) for chunk, array in zip(chunks, arrays)]
        embeddings = views[: len(self.vectors)]
        dense = views[len(self.vectors) :]
        return replace(
            self, vectors=tuple(embeddings), layers=tuple(zip(dense[::2], dense[1::2]))
        )

    def for_scaled_numbers(self, centre: np.ndarray, scale: np.ndarray) -> "Model":
        """Return an equivalent model for numeric features scaled as ``(x - centre) / scale``."""
        (kernel, bias), *other_layers = self.layers
        embedding_kernel, numeric_kernel = np.split(
            kernel, [len(kernel) - len(self.numbers)]
        )
        first_layer = (
            np.vstack([embedding_kernel, numeric_kernel * scale[:, None]]),
            bias + centre @ numeric_kernel,
        )
        return replace(self, layers=(first_layer, *other_layers))

    def for_raw_numbers(self, centre: np.ndarray, scale: np.ndarray) -> "Model":
        """Return an equivalent model for unscaled features, undoing :meth:`for_scaled_numbers`."""
        return self.for_scaled_numbers(-centre / scale, 1 / scale)

    def coefficients(self) -> list[float]:
        """Return a logistic model's intercept, followed by the weight of each numeric feature."""
        if self.categories or len(self.layers) > 1:
            raise ValueError(
                f"a {self.kind} model is not a logistic regression on numbers alone"
            )
        ((kernel, bias),) = self.layers
        return [*bias.tolist(), *kernel[:, 0].tolist()]

    def _arrays(self) -> list[np.ndarray]:
        return [*self.vectors, *(array for layer in self.layers for array in layer)]


def build_logistic_model(
    coefficients: Sequence[float], numeric_features: Sequence[str] = NUMERIC_FEATURES
) -> Model:
    """Build a logistic regression model from an intercept followed by the feature weights."""
    values = np.array(coefficients, dtype=float)
    return Model("logistic", tuple(numeric_features), ((values[1:, None], values[:1]),))


def init_network(
    kind: str,
    seed: int,
    categories: Sequence[CategoricalFeature] = CATEGORICAL_FEATURES,
    numeric_features: Sequence[str] = NUMERIC_FEATURES,
) -> Model:
    """Initialise a ``simple`` or ``deep`` network with random kernels (Glorot and Bengio, 2010).

    Embeddings start at zero, so a slot that is unseen in training behaves like an unknown code.
    """
    if kind not in HIDDEN_LAYERS:
        raise ValueError(f"kind must be one of {tuple(HIDDEN_LAYERS)}, not {kind!r}")
    rng = np.random.default_rng(seed)
    widths = [
        EMBEDDING_SIZE * len(categories) + len(numeric_features),
        *HIDDEN_LAYERS[kind],
        1,
    ]
    layers = tuple(
        (rng.uniform(-1, 1, shape) * np.sqrt(6 / sum(shape)), np.zeros(shape[1]))
        for shape in pairwise(widths)
    )
    embeddings = tuple(
        np.zeros((category.size, EMBEDDING_SIZE)) for category in categories
    )
    return Model(kind, tuple(numeric_features), layers, tuple(categories), embeddings)
