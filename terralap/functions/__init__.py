"""Column functions: geometry in ``st``, reporting units and rounding in ``units``."""
