"""Models for seasonal baselines, forecasts, region clusters, spatial modes and disturbances."""
