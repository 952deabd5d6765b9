"""Column expressions and NumPy kernels that run on the executors."""
