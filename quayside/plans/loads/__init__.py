"""End-to-end loads from download pages or delivered files into the berthing and cargo facts."""
