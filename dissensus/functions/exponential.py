"""An exponential function that is bitwise reproducible across machines. The last bit of `np.exp` varies by CPU."""

import numpy as np

# Algorithm and constants from fdlibm, the reference implementation for Java's `StrictMath.exp`.
_LN2_HIGH = 6.93147180369123816490e-01
_LN2_LOW = 1.90821492927058770002e-10
_POLYNOMIAL_COEFFICIENTS = (
    4.13813679705723846039e-08,
    -1.65339022054652515390e-06,
    6.61375632143793436117e-05,
    -2.77777777770155933842e-03,
    1.66666666666666019037e-01,
)
_NEAR_ZERO_THRESHOLD = 2.0**-28


def portable_exp(values: np.ndarray) -> np.ndarray:
    """Compute the element-wise exponential of finite values, accurate to one unit in the last place (ULP)."""
    exponents = np.rint(values / np.log(2))
    high = values - exponents * _LN2_HIGH
    low = exponents * _LN2_LOW
    remainder = high - low
    correction = remainder - remainder * remainder * np.polyval(
        _POLYNOMIAL_COEFFICIENTS, remainder * remainder
    )
    result = np.ldexp(
        1 - (low - remainder * correction / (2 - correction) - high),
        exponents.astype(np.int32),
    )
    return np.where(np.abs(values) < _NEAR_ZERO_THRESHOLD, 1 + values, result)
