"""Fast approximations using sketches and sampling, for when an exact result does not justify the shuffle cost."""
