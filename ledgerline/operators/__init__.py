"""Banking operators: reports, integrity checks, sketches, updates and settlement."""
