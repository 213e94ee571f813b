"""MLlib training, tuning and scoring over sequence examples."""
