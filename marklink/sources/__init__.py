"""Reading input tables, parsing dictionary lines and word lists, writing results."""
