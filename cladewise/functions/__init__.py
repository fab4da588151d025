"""Column expressions and the vectorized kernels that implement some of them."""
