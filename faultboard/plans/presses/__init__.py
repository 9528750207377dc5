"""Jobs that analyse press strokes, rejects and force curves."""
