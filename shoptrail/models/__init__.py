"""Small, interpretable models: propensity, segmentation, recommendations, forecasting and uplift."""
