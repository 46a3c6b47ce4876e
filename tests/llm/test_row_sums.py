"""Test grouped row sums, and the passage matrix products built on them, against dense NumPy equivalents."""

import numpy as np
import pytest

from linktally.llm import latent_space
from linktally.llm.latent_space import LatentOptions, LatentSpace, Passages
from linktally.llm.row_sums import VariableSizeGroups, to_bands, to_matrix
from tests.llm.support import ZipfTextGenerator, create_df


@pytest.mark.parametrize("sizes", [[0, 0], [3, 0, 31], [64], [1, 32, 0, 33, 20_000, 5]])
def test_sums_groups_of_any_size(sizes):
    rng = np.random.default_rng(1)
    matrix = rng.integers(-9, 9, (50, 11))
    indices = rng.integers(0, 50, sum(sizes))
    groups = VariableSizeGroups(indices, np.array(sizes))
    sums = to_matrix(np.stack([groups.sums(band) for band in to_bands(matrix)]), 11)
    assert sums.tolist() == [
        matrix[part].sum(axis=0).tolist()
        for part in np.split(indices, np.cumsum(sizes)[:-1])
    ]


def test_norms_and_gram_product_match_dense_reference():
    passages = Passages([*ZipfTextGenerator(28).texts(20), "", "ka", "lo " * 99], 64)
    rng = np.random.default_rng(2)
    passage_indices, terms, n = passages.term_counts
    counts = np.zeros((len(passages), 65))
    counts[passage_indices, terms] = n
    idf, vectors, weights = (
        rng.random(shape, np.float32) for shape in (65, (65, 11), (len(passages), 1))
    )
    np.testing.assert_allclose(passages.times(vectors), counts @ vectors, rtol=1e-5)
    sums = np.zeros_like(to_bands(vectors))
    passages.add_gram_product(to_bands(vectors), weights, sums)
    np.testing.assert_allclose(
        to_matrix(sums, 11), counts.T @ (counts @ vectors * weights), rtol=1e-4
    )
    np.testing.assert_allclose(
        passages.inverse_norms(idf)[:, 0],
        1 / np.linalg.norm(counts * idf, axis=1),
        rtol=1e-5,
    )


def test_only_power_iterations_emit_one_row_per_term(spark, monkeypatch):
    map_batches = latent_space.map_batches
    n_cells = []

    def map_batches_spy(df, func, schema):
        if "cells" in df.columns:
            n_cells.append(sum(len(row.cells) for row in df.collect()) // 4)
        return map_batches(df, func, schema)

    monkeypatch.setattr(latent_space, "map_batches", map_batches_spy)
    texts = create_df(spark, enumerate(ZipfTextGenerator(29).texts(10)))
    LatentSpace.fit(
        texts, texts, LatentOptions(n_terms=511, rank=8, power_iterations=1)
    )
    assert n_cells == [512 * 16, 16 * 16]
