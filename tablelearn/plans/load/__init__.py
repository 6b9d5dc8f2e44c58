"""Hourly electric load: cleaning, exploration, forecasting and forecast evaluation."""
