"""Individual load and report steps, each exposed as a DataFrame for inspection."""
