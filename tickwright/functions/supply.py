"""Modelled coin issuance from a halving schedule.

Issuance is estimated from the calendar date alone: a fixed number of blocks
per day since the genesis date, with the block reward halving every epoch of
a fixed number of blocks. The supply is 0 through the genesis date and stops
growing after the last modelled epoch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The schedule's constants: genesis date, 144 blocks a day, epochs of 210,000
# blocks, a first reward of 50 coins halving each epoch, six epochs modelled.
GENESIS = dt.date(2009, 1, 3)
BLOCKS_PER_DAY = 144
EPOCH_BLOCKS = 210_000
INITIAL_REWARD = 50.0
EPOCHS = 6


def issued_supply(
    date_col: Column,
    genesis: dt.date = GENESIS,
    blocks_per_day: int = BLOCKS_PER_DAY,
    epoch_blocks: int = EPOCH_BLOCKS,
    initial_reward: float = INITIAL_REWARD,
    epochs: int = EPOCHS,
) -> Column:
    """Coins issued by ``date_col``: sum over epochs k of
    ``clamp(h - epoch_blocks*k, 0, epoch_blocks) * reward / 2^k`` with
    ``h = blocks_per_day * days_since_genesis``. NULL for a NULL date.
    """
    height = F.datediff(date_col, F.lit(genesis)).cast("long") * F.lit(blocks_per_day)
    total = None
    for k in range(epochs):
        mined = F.least(F.greatest(height - F.lit(epoch_blocks * k), F.lit(0)), F.lit(epoch_blocks))
        term = mined.cast("double") * F.lit(initial_reward / 2**k)
        total = term if total is None else total + term
    return F.when(date_col.isNotNull(), total)
