"""The watch-pricing jobs, composed from the operators and the presets."""
