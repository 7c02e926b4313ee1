"""Batched shuffle of many small records between numbered partitions.

A corpus has billions of shingles or minimisers. One row per record would cost several times the
size of the text, so each partition sends one row per target, with records packed in binary columns.

The number of packed rows grows quadratically with the corpus, until each holds a single record.
Large exchanges therefore use two shuffles, each with a fan-out of only the square root of the
partition count. Both strategies deliver the same records in the same order.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from feedloom.llm.arrays import change_mask, lengths_to_offsets
from feedloom.llm.texts import Texts

# Above this many partitions, use a two-stage shuffle.
MAX_FAN_OUT = 8192

Records = dict[str, np.ndarray | Texts]

# Takes the targets and records of an intermediate partition and returns those to forward.
Combiner = Callable[[np.ndarray, Records], tuple[np.ndarray, Records]]


class Parcels:
    """Single-stage shuffle whose rows each pack many records from one ``origin`` to one ``target``.

    Each column has a NumPy dtype. A ``Texts`` column is unpacked as raw bytes, so it needs a
    separate length column and cannot be the first column.
    """

    def __init__(self, **types: type):
        self.types = types
        self.schema = ", ".join(
            ["target int", "origin int", *(f"{name} binary" for name in types)]
        )

    def among(self, n_partitions: int) -> "Parcels | RelayedParcels":
        """Choose a one- or two-stage shuffle for origin and target ids below ``n_partitions``."""
        if n_partitions <= MAX_FAN_OUT:
            return self
        return TwoStageShuffle(self.types, math.isqrt(n_partitions - 1) + 1)

    def pack(
        self, origin: int, targets: np.ndarray, **columns: np.ndarray | Texts
    ) -> pa.Table:
        """Pack records into one row per target, preserving their order."""
        order = np.argsort(targets, kind="stable")
        targets = targets[order].astype(np.int32)
        boundaries = np.append(np.flatnonzero(change_mask(targets)), len(targets))
        unique_targets = targets[boundaries[:-1]]
        packed = {
            "target": unique_targets,
            "origin": np.full_like(unique_targets, origin),
        }
        for name, dtype in self.types.items():
            if dtype is Texts:
                texts = columns[name].take(order)
                packed[name] = Texts(texts.data, texts.offsets[boundaries]).to_arrow()
            else:
                values = columns[name][order].astype(dtype)
                packed[name] = Texts(
                    values.view(np.uint8), boundaries * values.itemsize
                ).to_arrow()
        return pa.table(packed)

    def deliver(
        self, packed_df: DataFrame, combiner: Combiner | None = None
    ) -> GroupedData:
        """Group packed rows by target. ``combiner`` is unused, as there is no intermediate stage."""
        return packed_df.groupBy("target")

    def unpack(self, rows: pa.Table) -> dict[str, np.ndarray]:
        """Unpack rows into records sorted by ``origin``, which is added as a column."""
        rows = rows.sort_by("origin")
        buffers = {name: Texts.of(rows[name]) for name in self.types}
        records = {
            name: buffers[name].data.view(np.uint8 if dtype is Texts else dtype)
            for name, dtype in self.types.items()
        }
        first_column = next(iter(self.types))
        counts = (
            np.diff(buffers[first_column].offsets) // records[first_column].itemsize
        )
        return {"origin": np.repeat(rows["origin"].to_numpy(), counts), **records}


class TwoStageShuffle:
    """Variant of ``Parcels`` that repacks records in intermediate (relay) partitions.

    Every ``width`` partitions form a group, and ``seat`` is a partition's index within its group.
    One relay serves each pair of groups, so there are as many relays as partitions and each
    handles about one partition's worth of records.
    """

    def __init__(self, types: dict[str, type], width: int):
        self.width = width
        self.lengths = {
            name: f"{name}_bytes" for name, dtype in types.items() if dtype is Texts
        }
        length_types = dict.fromkeys(self.lengths.values(), np.int32)
        self.to_relay = Parcels(seat=np.uint16, **length_types, **types)
        self.to_target = Parcels(seat=np.uint16, **types)
        self.schema = self.to_relay.schema

    def pack(
        self, origin: int, targets: np.ndarray, **columns: np.ndarray | Texts
    ) -> pa.Table:
        """Pack records into one row per target group, with the target's index in ``seat``."""
        target_groups, local_indices = np.divmod(targets.astype(np.int64), self.width)
        relay_ids = origin // self.width * self.width + target_groups
        lengths = {
            column: np.diff(columns[name].offsets)
            for name, column in self.lengths.items()
        }
        return self.to_relay.pack(
            origin, relay_ids, seat=local_indices, **lengths, **columns
        )

    def deliver(
        self, packed_df: DataFrame, combiner: Combiner | None = None
    ) -> GroupedData:
        """Group by target, with one row per origin group and the origin's index in ``seat``."""

        def repack(rows: pa.Table) -> pa.Table:
            origin_group, target_group = divmod(rows["target"][0].as_py(), self.width)
            records = self.to_relay.unpack(rows)
            targets = target_group * self.width + records.pop("seat").astype(np.int64)
            for name, column in self.lengths.items():
                records[name] = Texts(
                    records[name], lengths_to_offsets(records.pop(column))
                )
            if combiner:
                targets, records = combiner(targets, records)
            local_indices = records.pop("origin") % self.width
            return self.to_target.pack(
                origin_group, targets, seat=local_indices, **records
            )

        repacked_df = self.to_relay.deliver(packed_df).applyInArrow(
            repack, self.to_target.schema
        )
        return self.to_target.deliver(repacked_df)

    def unpack(self, rows: pa.Table) -> dict[str, np.ndarray]:
        """Unpack rows and restore each record's ``origin``. See ``Parcels.unpack``."""
        records = self.to_target.unpack(rows)
        records["origin"] = records["origin"] * self.width + records.pop("seat")
        return records
