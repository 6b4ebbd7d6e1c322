"""Panel regressions on Spark: two-way within transform, least squares, IV and covariances.

Every pass over rows is a Spark aggregate or join; only matrices sized by the
number of regressors or periods are brought to the driver and solved there.
"""

from panelkit.models.distributions import f_upper_tail, t_two_sided_p
from panelkit.models.linear import (
    FixedEffectsFit,
    IVFit,
    PooledFit,
    cluster_covariance,
    fit_twfe,
    fit_twfe_iv,
    fit_pooled,
)
from panelkit.models.within import WithinResult, within_transform

__all__ = [
    "FixedEffectsFit",
    "IVFit",
    "PooledFit",
    "WithinResult",
    "cluster_covariance",
    "f_upper_tail",
    "fit_pooled",
    "fit_twfe",
    "fit_twfe_iv",
    "t_two_sided_p",
    "within_transform",
]
