"""DataFrame-to-DataFrame transformations. Each operates on an entire collection at once.

Rasters have two representations. *Image rows* have an ``image`` struct. *Pixel rows* have ``x``, ``y``
and ``lum3``, and optionally the raster's ``width`` and ``height``. In both, all other columns form
the raster's key and are passed through, and exact duplicate rows are counted once.
"""
