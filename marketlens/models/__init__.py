"""Training, persistence and inference for models of prices, companies and posts."""
