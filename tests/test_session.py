"""Sizing of the initial shuffle partition count from the input size."""

from __future__ import annotations

from openitems.session import shuffle_partitions_for


def test_one_partition_per_target_size_rounded_up():
    assert shuffle_partitions_for(100 * 2**40) == 409600
    assert shuffle_partitions_for(10 * 2**30 + 1) == 41


def test_small_inputs_keep_the_minimum():
    assert shuffle_partitions_for(0) == 8
    assert shuffle_partitions_for(2**30, minimum=2) == 4
