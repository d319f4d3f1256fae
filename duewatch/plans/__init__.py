"""Run plans: the staged batch run, restarts, replays and partial refreshes."""
