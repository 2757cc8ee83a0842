"""Normal-distribution constants for parametric VaR.

The quantile and density depend on the confidence level only, so they are
computed once on the driver and passed to Spark as literals.
"""

from __future__ import annotations

from statistics import NormalDist


def normal_constants(confidence: float) -> tuple[float, float]:
    """Return ``(z, phi)``: the standard normal quantile at ``confidence`` and its density.

    A confidence of 1 (or above) has no finite quantile and is rejected.
    """
    if not 0.0 < confidence < 1.0:
        raise ValueError(f"confidence must lie strictly between 0 and 1, got {confidence}")
    nd = NormalDist()
    z = nd.inv_cdf(confidence)
    return z, nd.pdf(z)
