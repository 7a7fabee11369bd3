"""DataFrame -> DataFrame steps: daily roll-up, streaks, features, reports, profiles, models and stores."""
