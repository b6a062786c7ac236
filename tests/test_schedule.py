"""The timed refresh loop, driven by a fake clock."""

from shelfwise.plans.schedule import run_on_schedule


class FakeClock:
    def __init__(self):
        self.now = 0.0
        self.sleeps = []

    def __call__(self):
        return self.now

    def sleep(self, seconds):
        self.sleeps.append(seconds)
        self.now += seconds


def test_first_run_after_delay_then_every_period_and_failures_do_not_stop():
    clock = FakeClock()
    started = []

    def job(n):
        started.append(clock.now)
        clock.now += 2.0
        if n == 1:
            raise RuntimeError("made-up failure for the test")

    runs = run_on_schedule(job, first_delay=5, period=900, max_runs=4, clock=clock, sleep=clock.sleep)
    assert runs == 4
    assert started == [5.0, 905.0, 1805.0, 2705.0]


def test_overrunning_job_starts_next_run_at_once_without_overlap():
    clock = FakeClock()
    started = []

    def job(n):
        started.append(clock.now)
        clock.now += 1000.0

    run_on_schedule(job, first_delay=5, period=900, max_runs=3, clock=clock, sleep=clock.sleep)
    assert started == [5.0, 1005.0, 2005.0]
