"""Lead and funnel models: customer identity resolution, Markov chains over stages, predictions and segmentation."""
