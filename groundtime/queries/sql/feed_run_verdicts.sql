${verdicts}
