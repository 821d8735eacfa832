"""NumPy kernels that run inside Spark tasks on bounded inputs, such as a tile, file or grid cell."""
