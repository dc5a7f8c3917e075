"""Deployable streaming jobs. Each takes a source folder, an output folder and a checkpoint folder."""
