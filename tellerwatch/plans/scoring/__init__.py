"""Model-based scoring and account segmentation."""
