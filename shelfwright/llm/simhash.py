"""64-bit SimHash fingerprints and a multi-index for them, in built-in expressions."""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One less than a power of two, so that the majority is the highest bit of the count. Any wider,
# and the generated code is more than the JVM compiles.
MAX_FEATURES = 31


def with_simhash(
    rows: DataFrame, features: str, name: str, start: str = "0", size: str | None = None
) -> DataFrame:
    """Add the majority in each bit of ``size`` 64-bit ``features`` from ``start``, by default all.

    The size must be odd and at most ``MAX_FEATURES``. All 64 bits are counted at once by full
    adders, each of which turns three words of one weight into a sum of that weight and a carry of
    the next. Missing features vote for and against in turn.
    """
    kept, size = rows.columns, size or f"size({features})"
    places = range(MAX_FEATURES)
    votes = (
        f"if({at} < {size}, {features}[{start} + {at}], {-(at % 2)}L)" for at in places
    )
    wires = {0: [f"coalesce({vote}, 0L)" for vote in votes]}
    top = MAX_FEATURES.bit_length() - 1
    while top not in wires:
        named = {
            f"_wire{weight}_{at}": wire
            for weight, own in wires.items()
            for at, wire in enumerate(own)
        }
        rows = rows.selectExpr(
            *kept, *(f"{wire} AS {alias}" for alias, wire in named.items())
        )
        sizes, wires = {weight: len(own) for weight, own in wires.items()}, {}
        for weight, size in sizes.items():
            own = [f"_wire{weight}_{at}" for at in range(size)]
            for a, b, c in zip(own[::3], own[1::3], own[2::3]):
                wires.setdefault(weight, []).append(f"{a} ^ {b} ^ {c}")
                wires.setdefault(weight + 1, []).append(
                    f"({a} & {b}) | ({c} & ({a} | {b}))"
                )
            wires.setdefault(weight, []).extend(own[size - size % 3 :])
    return rows.selectExpr(*kept, f"{wires[top][0]} AS {name}")


@dataclass(frozen=True)
class HammingIndex:
    """Join keys that bring together all fingerprints that differ in at most ``radius`` bits.

    A fingerprint is cut into ``blocks``. Within the radius, some block differs in at most
    ``radius // blocks`` bits (Norouzi, Punjani and Fleet, CVPR 2012), so the stored side is listed
    under all such variants and the other side needs one exact lookup per block. Fewer blocks meet
    fewer strangers but need more variants.
    """

    radius: int = 7
    blocks: int = 4

    def __post_init__(self):
        if self.blocks not in (2, 4, 8) or self.radius < 0:
            raise ValueError("blocks must be 2, 4 or 8, and radius at least 0")

    @property
    def _flips(self) -> list[int]:
        bits = [1 << at for at in range(64 // self.blocks)]
        sizes = range(self.radius // self.blocks + 1)
        return [sum(chosen) for size in sizes for chosen in combinations(bits, size)]

    @property
    def keys_per_entry(self) -> int:
        """How many keys a stored fingerprint is listed under."""
        return self.blocks * len(self._flips)

    def lookup_keys(self, fingerprint: Column, family: Column) -> Column:
        """The keys to look up; they only meet stored fingerprints of the same ``family`` number."""
        bits = 64 // self.blocks
        return F.array(
            *(
                F.shiftleft(family.cast("bigint") * self.blocks + block, bits)
                + F.shiftright(fingerprint, block * bits).bitwiseAND(2**bits - 1)
                for block in range(self.blocks)
            )
        )

    def stored_keys(self, fingerprint: Column, family: Column) -> Column:
        """The keys to list a stored fingerprint under."""
        flips = F.lit(self._flips).cast("array<bigint>")
        variants = F.transform(
            self.lookup_keys(fingerprint, family),
            lambda key: F.transform(flips, lambda flip: key.bitwiseXOR(flip)),
        )
        return F.flatten(variants)
