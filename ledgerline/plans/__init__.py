"""Banking data flows: cleaning (silver), reports (gold) and analyses."""
