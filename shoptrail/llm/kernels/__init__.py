"""NumPy and Arrow kernels that run inside Spark tasks on chunks of bounded size."""
