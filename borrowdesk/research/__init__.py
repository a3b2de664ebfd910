"""Historical analyses: episodes, replays, sensitivities, fee behaviour, exposure and co-movement."""
